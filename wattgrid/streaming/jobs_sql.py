"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs,
stated as the equivalent batch computation over the whole feed."""

STREAM_HOURLY_BUILDING_USAGE = """
WITH d AS (
    SELECT DISTINCT building_id, meter, "timestamp", meter_reading, received_at FROM meter_readings
    WHERE building_id IS NOT NULL AND received_at <= "timestamp" + INTERVAL 48 HOUR
)
SELECT building_id, meter, date_trunc('hour', "timestamp") AS hour_start, sum(meter_reading) AS total, count(*) AS n
FROM d GROUP BY 1, 2, 3
"""

STREAM_LATEST_READING = """
SELECT building_id, meter, "timestamp", meter_reading, received_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY building_id, meter
        ORDER BY "timestamp" DESC, received_at DESC, meter_reading DESC NULLS LAST) AS rn
    FROM meter_readings WHERE building_id IS NOT NULL
) WHERE rn = 1
"""

STREAM_LATE_ARRIVAL_COUNTS = """
WITH d AS (SELECT received_at, epoch_us(received_at) - epoch_us("timestamp") AS delay FROM meter_readings)
SELECT CAST(received_at AS DATE) AS arrival_day,
       CASE WHEN delay <= 2 * 3600000000 THEN 'on_time'
            WHEN delay <= 48 * 3600000000 THEN 'late'
            ELSE 'very_late' END AS band,
       count(*) AS n
FROM d GROUP BY 1, 2
"""
