"""Reference SQL (DuckDB dialect) for the readings jobs.

Each constant states, over views named like the tables, what the job of the same
name returns; the tests compare the Spark job with it.
"""

# The clean readings: no outlier building 1099, no electricity (meter 0) of
# buildings up to 104 before 2016-05-20 00:00.  NULL ids never match.
CLEAN_READINGS_CTE = """clean AS (
    SELECT building_id, meter, "timestamp", meter_reading, received_at
    FROM meter_readings
    WHERE (building_id IS NULL OR building_id <> 1099)
      AND NOT coalesce(building_id <= 104 AND meter = 0
                       AND "timestamp" < TIMESTAMP '2016-05-20 00:00:00', false)
)"""

EXCLUDE_OUTLIER_BUILDING = """
SELECT building_id, meter, "timestamp", meter_reading, received_at
FROM meter_readings
WHERE building_id IS NULL OR building_id <> 1099
"""

EXCLUDE_BAD_SEGMENT = f"""
WITH {CLEAN_READINGS_CTE}
SELECT * FROM clean
"""

SEGMENT_BEFORE_AFTER = """
SELECT building_id, "timestamp", meter_reading,
       CASE WHEN "timestamp" < TIMESTAMP '2016-05-20 00:00:00' THEN 'before' ELSE 'after' END AS side
FROM meter_readings
WHERE building_id <= 104 AND meter = 0
"""

HOLDOUT_SPLIT = f"""
WITH {CLEAN_READINGS_CTE}
SELECT building_id, meter, "timestamp", meter_reading,
       "timestamp" >= TIMESTAMP '2016-10-01 00:00:00' AS is_holdout
FROM clean
"""

READINGS_WITH_BUILDINGS = f"""
WITH {CLEAN_READINGS_CTE}
SELECT r.building_id, r.meter, r."timestamp", r.meter_reading,
       b.site_id, b.primary_use, b.square_feet, b.year_built, b.floor_count
FROM clean r LEFT JOIN building_metadata b ON r.building_id = b.building_id
"""

DAILY_USE_BY_PRIMARY_USE = f"""
WITH {CLEAN_READINGS_CTE}
SELECT b.primary_use, CAST(r."timestamp" AS DATE) AS day,
       avg(r.meter_reading) AS mean_reading, count(r.meter_reading) AS n_readings
FROM clean r LEFT JOIN building_metadata b ON r.building_id = b.building_id
GROUP BY 1, 2
"""

CALENDAR_FEATURES = """
SELECT "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday,
       CAST(day("timestamp") AS INTEGER) AS day,
       CAST(month("timestamp") AS INTEGER) AS month,
       CAST(week("timestamp") AS INTEGER) AS iso_week,
       CAST(date_diff('day', DATE '0001-01-01', CAST("timestamp" AS DATE)) + 1 AS INTEGER) AS ordinal
FROM (SELECT DISTINCT "timestamp" FROM meter_readings)
"""

DAILY_MEAN_READING = f"""
WITH {CLEAN_READINGS_CTE},
agg AS (
    SELECT CAST("timestamp" AS DATE) AS day, avg(meter_reading) AS mean_reading, count(meter_reading) AS n
    FROM clean GROUP BY 1
),
spine AS (
    SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM agg
)
SELECT s.day, a.mean_reading, coalesce(a.n, 0) AS n
FROM spine s LEFT JOIN agg a ON s.day = a.day
"""

HOURLY_MEAN_READING = f"""
WITH {CLEAN_READINGS_CTE},
agg AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, avg(meter_reading) AS mean_reading, count(meter_reading) AS n
    FROM clean GROUP BY 1
),
spine AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM agg
)
SELECT s.hour_start, a.mean_reading, coalesce(a.n, 0) AS n
FROM spine s LEFT JOIN agg a ON s.hour_start = a.hour_start
"""


def histogram_sql(source_cte: str, group_col: str) -> str:
    """Ten equal-width bins per group of ``v`` in CTE ``src``; empty bins count 0."""
    return f"""
WITH {source_cte},
st AS (
    SELECT {group_col},
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM src GROUP BY {group_col}
),
st2 AS (SELECT {group_col}, lo, hi, (hi - lo) / 10.0 AS w FROM st),
cnt AS (
    SELECT s.{group_col}, CAST(least(floor((s.v - t.lo) / t.w), 9) AS INTEGER) AS bin, count(*) AS n
    FROM src s JOIN st2 t ON s.{group_col} = t.{group_col}
    GROUP BY 1, 2
),
spine AS (SELECT {group_col}, lo, w, CAST(unnest(range(0, 10)) AS INTEGER) AS bin FROM st2)
SELECT p.{group_col}, p.bin, p.lo + p.bin * p.w AS bin_start, p.lo + (p.bin + 1) * p.w AS bin_end,
       coalesce(c.n, 0) AS n
FROM spine p LEFT JOIN cnt c ON p.{group_col} = c.{group_col} AND p.bin = c.bin
"""


READING_HISTOGRAM_BY_METER = histogram_sql(
    CLEAN_READINGS_CTE + ", src AS (SELECT meter, meter_reading AS v FROM clean WHERE meter_reading IS NOT NULL)",
    "meter",
)

SEGMENT_HISTOGRAMS = histogram_sql(
    """src AS (
    SELECT CASE WHEN "timestamp" < TIMESTAMP '2016-05-20 00:00:00' THEN 'before' ELSE 'after' END AS side,
           meter_reading AS v
    FROM meter_readings
    WHERE building_id <= 104 AND meter = 0 AND meter_reading IS NOT NULL
)""",
    "side",
)

OUTLIER_IMPACT_DAILY = """
WITH agg AS (
    SELECT CAST("timestamp" AS DATE) AS day,
           avg(meter_reading) AS mean_all,
           avg(CASE WHEN building_id = 1099 THEN meter_reading END) AS mean_outlier,
           avg(CASE WHEN building_id IS NULL OR building_id <> 1099 THEN meter_reading END) AS mean_rest
    FROM meter_readings GROUP BY 1
),
spine AS (
    SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM agg
)
SELECT s.day, a.mean_all, a.mean_outlier, a.mean_rest
FROM spine s LEFT JOIN agg a ON s.day = a.day
"""

TOP_BUILDINGS_BY_MEAN_READING = """
WITH per AS (
    SELECT meter, building_id, avg(meter_reading) AS mean_reading, count(*) AS n
    FROM meter_readings
    WHERE building_id IS NOT NULL AND meter_reading IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY meter ORDER BY mean_reading DESC, building_id ASC) AS rnk FROM per
)
SELECT meter, CAST(rnk AS INTEGER) AS rank, building_id, mean_reading, n
FROM ranked WHERE rnk <= 10
"""

ZERO_SHARE_BY_SITE_DAY = """
SELECT b.site_id, CAST(r."timestamp" AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE r.meter_reading = 0) AS n_zero,
       CAST(count(*) FILTER (WHERE r.meter_reading = 0) AS DOUBLE) / count(*) AS zero_share
FROM meter_readings r LEFT JOIN building_metadata b ON r.building_id = b.building_id
WHERE r.meter = 0 AND r.meter_reading IS NOT NULL
GROUP BY 1, 2
"""

CONSTANT_BASELINE_RMSLE = f"""
WITH {CLEAN_READINGS_CTE},
v AS (
    SELECT "timestamp" < TIMESTAMP '2016-10-01 00:00:00' AS is_train, ln(1 + meter_reading) AS y
    FROM clean WHERE meter_reading >= 0
),
m AS (
    SELECT count(*) FILTER (WHERE is_train) AS n_train,
           count(*) FILTER (WHERE NOT is_train) AS n_holdout,
           avg(y) FILTER (WHERE is_train) AS mean_log_label
    FROM v
)
SELECT m.n_train, m.n_holdout, m.mean_log_label,
       sqrt(avg(power(v.y - ln(1 + (exp(m.mean_log_label) - 1)), 2)) FILTER (WHERE NOT v.is_train)) AS rmsle
FROM v, m
GROUP BY m.n_train, m.n_holdout, m.mean_log_label
"""

METER_MIX_BY_SITE_MONTH = f"""
WITH {CLEAN_READINGS_CTE},
totals AS (
    SELECT b.site_id, CAST(month(r."timestamp") AS INTEGER) AS month, r.meter,
           sum(r.meter_reading) AS total, count(*) AS n_readings
    FROM clean r JOIN building_metadata b ON r.building_id = b.building_id
    WHERE b.site_id IS NOT NULL AND r.meter_reading IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT site_id, month, meter, total, n_readings,
       CASE WHEN sum(total) OVER (PARTITION BY site_id, month) <> 0
            THEN total / sum(total) OVER (PARTITION BY site_id, month) END AS share
FROM totals
"""
