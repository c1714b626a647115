"""Reference SQL (DuckDB dialect) for the feed, profile, feature and prediction jobs."""

from wattgrid.plans.readings_sql import CLEAN_READINGS_CTE
from wattgrid.plans.weather_sql import MEASURES, fill_ctes

# Validation rules of the ingest, first failing rule wins.
_REASON = """CASE
        WHEN r.building_id IS NULL THEN 'null_building'
        WHEN k.building_id IS NULL THEN 'unknown_building'
        WHEN r.meter IS NULL OR r.meter NOT IN (0, 1, 2, 3) THEN 'bad_meter'
        WHEN r.meter_reading IS NULL THEN 'null_reading'
        WHEN r.meter_reading < 0 THEN 'negative_reading'
        WHEN r."timestamp" <> date_trunc('hour', r."timestamp") THEN 'off_hour'
        WHEN r."timestamp" < TIMESTAMP '2016-01-01 00:00:00' OR r."timestamp" >= TIMESTAMP '2017-01-01 00:00:00' THEN 'out_of_range'
    END"""

_CLASSIFIED_CTE = f"""classified AS (
    SELECT r.*, {_REASON} AS reason
    FROM meter_readings r
    LEFT JOIN (SELECT DISTINCT building_id FROM building_metadata) k ON r.building_id = k.building_id
)"""

READINGS_QUARANTINE = f"""
WITH {_CLASSIFIED_CTE}
SELECT building_id, meter, "timestamp", meter_reading, received_at, reason FROM classified WHERE reason IS NOT NULL
"""

READINGS_INGEST = f"""
WITH {_CLASSIFIED_CTE}
SELECT DISTINCT building_id, meter, "timestamp", meter_reading, received_at, CAST("timestamp" AS DATE) AS day
FROM classified WHERE reason IS NULL
"""

_LATEST_CTE = """latest AS (
    SELECT building_id, meter, "timestamp", meter_reading, received_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY building_id, meter, "timestamp"
            ORDER BY received_at DESC NULLS LAST, meter_reading DESC NULLS LAST) AS rn
        FROM meter_readings WHERE building_id IS NOT NULL
    ) WHERE rn = 1
)"""

READINGS_LATEST_UPSERT = f"""
WITH {_LATEST_CTE}
SELECT * FROM latest
"""

ZERO_READING_RUNS = f"""
WITH {_LATEST_CTE},
z AS (
    SELECT building_id, meter, "timestamp",
           epoch_us("timestamp") // 3600000000
             - row_number() OVER (PARTITION BY building_id, meter ORDER BY "timestamp") AS island
    FROM latest
    WHERE "timestamp" = date_trunc('hour', "timestamp") AND meter_reading = 0
)
SELECT building_id, meter, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS n_hours
FROM z GROUP BY building_id, meter, island HAVING count(*) >= 24
"""

MISSING_READING_HOURS = """
WITH h AS (
    SELECT DISTINCT building_id, meter, "timestamp" FROM meter_readings
    WHERE building_id IS NOT NULL AND "timestamp" = date_trunc('hour', "timestamp")
),
p AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY building_id, meter ORDER BY "timestamp") AS prev FROM h
)
SELECT building_id, meter, prev + INTERVAL 1 HOUR AS gap_start, "timestamp" - INTERVAL 1 HOUR AS gap_end,
       (epoch_us("timestamp") - epoch_us(prev)) // 3600000000 - 1 AS n_hours
FROM p WHERE prev IS NOT NULL AND (epoch_us("timestamp") - epoch_us(prev)) // 3600000000 > 1
"""

BUILDING_DAILY_CONSUMPTION = f"""
WITH {_LATEST_CTE}
SELECT building_id, meter, CAST("timestamp" AS DATE) AS day, sum(meter_reading) AS total,
       count(DISTINCT CASE WHEN meter_reading IS NOT NULL THEN date_trunc('hour', "timestamp") END) AS n_hours
FROM latest
WHERE building_id <> 1099
  AND NOT coalesce(building_id <= 104 AND meter = 0 AND "timestamp" < TIMESTAMP '2016-05-20 00:00:00', false)
GROUP BY 1, 2, 3
"""

METER_DATA_QUALITY = """
WITH v AS (
    SELECT building_id, meter, "timestamp", meter_reading, received_at, count(*) AS c
    FROM meter_readings GROUP BY ALL
),
k AS (
    SELECT building_id, meter, "timestamp", count(*) AS versions FROM v GROUP BY ALL
)
SELECT v.building_id, v.meter,
       CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeats,
       (SELECT count(*) FROM k WHERE k.building_id IS NOT DISTINCT FROM v.building_id AND k.meter = v.meter AND k.versions > 1) AS n_corrected_keys,
       CAST(sum(CASE WHEN meter_reading IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN meter_reading < 0 THEN c ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(sum(CASE WHEN meter_reading = 0 THEN c ELSE 0 END) AS BIGINT) AS n_zero,
       CAST(sum(CASE WHEN received_at > "timestamp" + INTERVAL 48 HOUR THEN c ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(CASE WHEN "timestamp" <> date_trunc('hour', "timestamp") THEN c ELSE 0 END) AS BIGINT) AS n_off_hour,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM v GROUP BY v.building_id, v.meter
"""

BUILDING_METADATA_CHECK = """
WITH v AS (SELECT *, count(*) AS c FROM building_metadata GROUP BY ALL)
SELECT building_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM v GROUP BY building_id HAVING sum(c) > 1
"""

BUILDING_MASTER = """
WITH tidy AS (
    SELECT * REPLACE (nullif(trim(regexp_replace(nfc_normalize(primary_use), ' +', ' ', 'g')), '') AS primary_use)
    FROM building_metadata
), counted AS (
    SELECT primary_use AS spelling, count(*) AS n FROM tidy WHERE primary_use IS NOT NULL GROUP BY primary_use
), spellings AS (
    SELECT spelling FROM counted QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1
), clean AS (
    SELECT building_id, site_id, spelling AS primary_use, square_feet, year_built, floor_count
    FROM tidy LEFT JOIN spellings ON lower(spelling) = lower(primary_use)
), versions AS (
    SELECT *, count(*) AS n FROM clean GROUP BY ALL
)
SELECT building_id, site_id, primary_use, square_feet, year_built, floor_count,
       CAST(sum(n) OVER same AS BIGINT) AS n_rows, count(*) OVER same > 1 AS conflicting
FROM versions WINDOW same AS (PARTITION BY building_id)
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY square_feet DESC NULLS LAST, primary_use NULLS LAST,
                           site_id NULLS LAST, year_built NULLS LAST, floor_count NULLS LAST) = 1
"""


def _ranges(table: str, cols: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS old_type, "
        f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, count({c}) AS n_non_null FROM {table}"
        for c, t in cols
    )


_PROFILED = (
    ("meter_readings", [("building_id", "BIGINT"), ("meter", "INT"), ("meter_reading", "DOUBLE")]),
    ("building_metadata", [("site_id", "INT"), ("building_id", "BIGINT"), ("square_feet", "INT"), ("year_built", "INT"), ("floor_count", "INT")]),
    ("weather_train", [("site_id", "INT")] + [(m, "DOUBLE") for m in MEASURES]),
)
_RANGES = " UNION ALL ".join(_ranges(t, cols) for t, cols in _PROFILED)

NUMERIC_COLUMN_RANGES = f"""
SELECT table_name, column_name, min_value, max_value, n_non_null FROM ({_RANGES})
"""

NARROW_NUMERIC_TYPES = f"""
SELECT table_name, column_name, old_type,
       CASE
         WHEN min_value IS NULL THEN old_type
         WHEN old_type IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN
           CASE WHEN min_value > -128 AND max_value < 127 THEN 'TINYINT'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'SMALLINT'
                WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'INT'
                ELSE 'BIGINT' END
         WHEN min_value > -3.4028235e38 AND max_value < 3.4028235e38 THEN 'FLOAT'
         ELSE 'DOUBLE'
       END AS new_type
FROM ({_RANGES})
"""

_VOCAB_CTE = """vocab AS (
    SELECT primary_use, CAST(row_number() OVER (ORDER BY primary_use) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT primary_use FROM building_metadata WHERE primary_use IS NOT NULL)
),
vocab_size AS (SELECT CAST(count(*) AS INTEGER) AS n FROM vocab)"""

PRIMARY_USE_ENCODING = f"""
WITH {_VOCAB_CTE}
SELECT primary_use, code FROM vocab
"""

TRAINING_CTES = f"""{CLEAN_READINGS_CTE},
{fill_ctes('weather_train')},
{_VOCAB_CTE},
training AS (
    SELECT r.building_id, r.meter, b.site_id, r."timestamp",
           coalesce(v.code, (SELECT n FROM vocab_size)) AS primary_use,
           ln(1 + b.square_feet) AS square_feet,
           f.air_temperature, f.cloud_coverage, f.dew_temperature, f.precip_depth_1_hr,
           CAST(hour(r."timestamp") AS INTEGER) AS hour,
           CAST(isodow(r."timestamp") - 1 AS INTEGER) AS weekday,
           CASE WHEN r.meter_reading > -1 THEN ln(1 + r.meter_reading) END AS label
    FROM clean r
    LEFT JOIN building_metadata b ON r.building_id = b.building_id
    LEFT JOIN filled f ON b.site_id = f.site_id AND r."timestamp" = f."timestamp"
    LEFT JOIN vocab v ON b.primary_use = v.primary_use
)"""

TRAINING_TABLE = f"WITH {TRAINING_CTES}\nSELECT * FROM training"

SCORING_ONLY_CTES = f"""{fill_ctes('weather_test', sfx='_s')},
scoring AS (
    SELECT q.row_id, q.building_id, q.meter, b.site_id,
           coalesce(v.code, (SELECT n FROM vocab_size)) AS primary_use,
           ln(1 + b.square_feet) AS square_feet,
           f.air_temperature, f.cloud_coverage, f.dew_temperature, f.precip_depth_1_hr,
           CAST(hour(q."timestamp") AS INTEGER) AS hour,
           CAST(isodow(q."timestamp") - 1 AS INTEGER) AS weekday
    FROM meter_requests q
    LEFT JOIN building_metadata b ON q.building_id = b.building_id
    LEFT JOIN filled_s f ON b.site_id = f.site_id AND q."timestamp" = f."timestamp"
    LEFT JOIN vocab v ON b.primary_use = v.primary_use
)"""

SCORING_CTES = f"{_VOCAB_CTE},\n{SCORING_ONLY_CTES}"

SCORING_TABLE = f"WITH {SCORING_CTES}\nSELECT * FROM scoring"

_TRAINING_COLUMNS = ("building_id", "meter", "site_id", "timestamp", "primary_use", "square_feet",
                     "air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr", "hour", "weekday", "label")
_SCORING_COLUMNS = ("row_id", "building_id", "meter", "site_id", "primary_use", "square_feet",
                    "air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr", "hour", "weekday")


def _null_rows(source: str, table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null FROM {table}"
        for c in cols
    )


TRAINING_FEATURE_NULLS = f"""
WITH {TRAINING_CTES},
{SCORING_ONLY_CTES}
{_null_rows('training', 'training', _TRAINING_COLUMNS)}
UNION ALL
{_null_rows('scoring', 'scoring', _SCORING_COLUMNS)}
"""

_ORDER = ", ".join(f'"{c}" ASC NULLS FIRST' for c in ("timestamp", "building_id", "meter", "label", "site_id", "primary_use", "square_feet", "air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr", "hour", "weekday"))

CONTIGUOUS_FOLDS = f"""
WITH {TRAINING_CTES},
sized AS (SELECT count(*) AS n FROM training),
bounds_k AS (
    SELECT n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END AS b1,
           2 * (n // 3) + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END AS b2
    FROM sized
),
pos AS (SELECT building_id, meter, "timestamp", label, row_number() OVER (ORDER BY {_ORDER}) - 1 AS p FROM training)
SELECT building_id, meter, "timestamp", label,
       CAST(CASE WHEN p < b1 THEN 0 WHEN p < b2 THEN 1 ELSE 2 END AS INTEGER) AS fold
FROM pos, bounds_k
"""

READINGS_WITH_WEATHER = f"""
WITH {CLEAN_READINGS_CTE},
{fill_ctes('weather_train')}
SELECT r.building_id, r.meter, r."timestamp", r.meter_reading,
       b.site_id, b.primary_use, b.square_feet, b.year_built, b.floor_count,
       {", ".join(f"f.{m}" for m in MEASURES)}
FROM clean r
LEFT JOIN building_metadata b ON r.building_id = b.building_id
LEFT JOIN filled f ON b.site_id = f.site_id AND r."timestamp" = f."timestamp"
"""

SITE_DAILY_LOAD_VS_TEMPERATURE = f"""
WITH {CLEAN_READINGS_CTE},
{fill_ctes('weather_train')},
load AS (
    SELECT b.site_id, CAST(r."timestamp" AS DATE) AS day, avg(r.meter_reading) AS mean_reading, count(*) AS n_readings
    FROM clean r JOIN building_metadata b ON r.building_id = b.building_id
    WHERE r.meter = 0 AND r.meter_reading IS NOT NULL
    GROUP BY 1, 2
),
temp AS (
    SELECT site_id, CAST("timestamp" AS DATE) AS day, avg(air_temperature) AS mean_air_temperature
    FROM filled GROUP BY 1, 2
)
SELECT coalesce(l.site_id, t.site_id) AS site_id, coalesce(l.day, t.day) AS day,
       l.mean_reading, coalesce(l.n_readings, 0) AS n_readings, t.mean_air_temperature
FROM load l FULL JOIN temp t ON l.site_id = t.site_id AND l.day = t.day
"""

REQUEST_COVERAGE_CHECK = f"""
WITH {fill_ctes('weather_test')},
hours AS (SELECT DISTINCT site_id, "timestamp" FROM filled),
sites AS (SELECT DISTINCT building_id, site_id FROM building_metadata),
per_site AS (
    SELECT q.row_id, q.meter, s.site_id, h.site_id IS NOT NULL AS has_weather
    FROM meter_requests q
    LEFT JOIN sites s ON q.building_id = s.building_id
    LEFT JOIN hours h ON s.site_id = h.site_id AND q."timestamp" = h."timestamp"
),
per_request AS (
    SELECT row_id, meter, bool_or(site_id IS NOT NULL) AS known,
           bool_or(site_id IS NOT NULL AND NOT has_weather) AS lacks
    FROM per_site GROUP BY 1, 2
)
SELECT meter, count(*) AS n_requests, count(*) FILTER (WHERE NOT known) AS n_no_building,
       count(*) FILTER (WHERE known AND lacks) AS n_no_weather
FROM per_request GROUP BY meter
"""

_ENSEMBLE_CTE = """ens AS (
    SELECT row_id,
           CASE WHEN count(*) = count(log_prediction) THEN
             CASE WHEN sum(exp(log_prediction) - 1) / 3.0 < 0 THEN 0.0 ELSE sum(exp(log_prediction) - 1) / 3.0 END
           END AS meter_reading
    FROM fold_predictions GROUP BY row_id
)"""

ENSEMBLE_AVERAGE = f"""
WITH {_ENSEMBLE_CTE}
SELECT row_id, meter_reading FROM ens
"""

PREDICTIONS_FILE_CHECK = f"""
WITH {_ENSEMBLE_CTE}
SELECT (SELECT count(*) FROM ens) AS actual, (SELECT count(*) FROM meter_requests) AS expected,
       (SELECT count(*) FROM ens) = (SELECT count(*) FROM meter_requests) AS valid
"""

PREDICTIONS_WITH_REQUESTS = f"""
WITH {_ENSEMBLE_CTE}
SELECT e.row_id, e.meter_reading, q.building_id, q.meter, q."timestamp"
FROM ens e LEFT JOIN meter_requests q ON e.row_id = q.row_id
"""

PREDICTION_PROFILE = f"""
WITH {_ENSEMBLE_CTE},
r AS (SELECT q."timestamp", e.meter_reading FROM ens e JOIN meter_requests q ON e.row_id = q.row_id WHERE q.building_id <= 104),
h AS (SELECT date_trunc('hour', "timestamp") AS p, avg(meter_reading) AS v FROM r GROUP BY 1),
d AS (SELECT date_trunc('day', "timestamp") AS p, avg(meter_reading) AS v FROM r GROUP BY 1),
hs AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 HOUR)) AS p FROM h),
ds AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS p FROM d)
SELECT 'hour' AS grain, hs.p AS period_start, h.v AS mean_prediction FROM hs LEFT JOIN h ON hs.p = h.p
UNION ALL
SELECT 'day', ds.p, d.v FROM ds LEFT JOIN d ON ds.p = d.p
"""

PREDICTIONS_CSV_ROUND_TRIP = ENSEMBLE_AVERAGE

SITE_HOURLY_LOAD_PROFILE = f"""
WITH {CLEAN_READINGS_CTE},
{fill_ctes('weather_train')},
load AS (
    SELECT b.site_id, CAST(hour(r."timestamp") AS INTEGER) AS hour, avg(r.meter_reading) AS mean_reading, count(*) AS n_readings
    FROM clean r JOIN building_metadata b ON r.building_id = b.building_id
    WHERE r.meter = 0 AND r.meter_reading IS NOT NULL
    GROUP BY 1, 2
),
temp AS (
    SELECT site_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(air_temperature) AS mean_air_temperature
    FROM filled GROUP BY 1, 2
)
SELECT coalesce(l.site_id, t.site_id) AS site_id, coalesce(l.hour, t.hour) AS hour,
       l.mean_reading, coalesce(l.n_readings, 0) AS n_readings, t.mean_air_temperature
FROM load l FULL JOIN temp t ON l.site_id = t.site_id AND l.hour = t.hour
"""

READING_CORRECTION_DELTAS = """
WITH r AS (
    SELECT * FROM meter_readings WHERE building_id IS NOT NULL AND meter_reading IS NOT NULL
),
ranked AS (
    SELECT building_id, meter, "timestamp", meter_reading,
           row_number() OVER (PARTITION BY building_id, meter, "timestamp" ORDER BY received_at ASC, meter_reading ASC) AS first_rn,
           row_number() OVER (PARTITION BY building_id, meter, "timestamp" ORDER BY received_at DESC, meter_reading DESC) AS last_rn,
           count(*) OVER (PARTITION BY building_id, meter, "timestamp") AS n
    FROM r
),
per_key AS (
    SELECT building_id, meter, "timestamp",
           max(CASE WHEN last_rn = 1 THEN meter_reading END) - max(CASE WHEN first_rn = 1 THEN meter_reading END) AS delta
    FROM ranked WHERE n > 1 GROUP BY 1, 2, 3
)
SELECT building_id, meter, count(*) AS n_multi_keys, count(*) FILTER (WHERE delta <> 0) AS n_changed_keys,
       sum(abs(delta)) AS total_abs_change
FROM per_key GROUP BY 1, 2
"""

BUILDING_ENERGY_BENCHMARK = f"""
WITH {_LATEST_CTE},
uses AS (
    SELECT building_id, square_feet,
           trim(regexp_replace(lower(nfc_normalize(primary_use)), ' +', ' ', 'g')) AS building_use
    FROM building_metadata WHERE square_feet > 0
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY square_feet DESC, building_use NULLS LAST) = 1
),
means AS (
    SELECT building_id, meter, avg(meter_reading) AS mean_reading
    FROM latest
    WHERE building_id <> 1099 AND meter_reading IS NOT NULL
      AND NOT coalesce(building_id <= 104 AND meter = 0 AND "timestamp" < TIMESTAMP '2016-05-20 00:00:00', false)
    GROUP BY 1, 2
),
rated AS (SELECT *, mean_reading / square_feet AS intensity FROM means JOIN uses USING (building_id))
SELECT building_id, meter, building_use, square_feet, mean_reading, intensity,
       count(*) OVER peers AS n_peers, median(intensity) OVER peers AS peer_median,
       CAST(rank() OVER (PARTITION BY meter, building_use ORDER BY intensity DESC) AS INTEGER) AS rank
FROM rated
WINDOW peers AS (PARTITION BY meter, building_use)
"""

SEASONAL_PROFILE_FORECAST = """
WITH history AS (
    SELECT building_id, meter, month("timestamp") AS m, isodow("timestamp") AS d, hour("timestamp") AS h, ln(1 + meter_reading) AS v
    FROM meter_readings
    WHERE meter_reading >= 0 AND building_id IS DISTINCT FROM 1099
      AND NOT coalesce(building_id <= 104 AND meter = 0 AND "timestamp" < TIMESTAMP '2016-05-20 00:00:00', false)
),
asked AS (SELECT row_id, building_id, meter, month("timestamp") AS m, isodow("timestamp") AS d, hour("timestamp") AS h FROM meter_requests),
l1 AS (SELECT building_id, meter, m, d, h, avg(v) AS v1 FROM history GROUP BY ALL),
l2 AS (SELECT building_id, meter, m, h, avg(v) AS v2 FROM history GROUP BY ALL),
l3 AS (SELECT building_id, meter, h, avg(v) AS v3 FROM history GROUP BY ALL),
l4 AS (SELECT building_id, meter, avg(v) AS v4 FROM history GROUP BY ALL),
l5 AS (SELECT meter, avg(v) AS v5 FROM history GROUP BY ALL)
SELECT row_id, exp(coalesce(v1, v2, v3, v4, v5)) - 1 AS meter_reading,
       CASE WHEN v1 IS NOT NULL THEN 1 WHEN v2 IS NOT NULL THEN 2 WHEN v3 IS NOT NULL THEN 3
            WHEN v4 IS NOT NULL THEN 4 WHEN v5 IS NOT NULL THEN 5 END AS level
FROM asked
LEFT JOIN l1 USING (building_id, meter, m, d, h)
LEFT JOIN l2 USING (building_id, meter, m, h)
LEFT JOIN l3 USING (building_id, meter, h)
LEFT JOIN l4 USING (building_id, meter)
LEFT JOIN l5 USING (meter)
"""

READINGS_VERSION_HISTORY = """
WITH arrivals AS (
    SELECT building_id, meter, "timestamp", received_at, max(meter_reading) AS meter_reading
    FROM meter_readings WHERE building_id IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter, "timestamp" ORDER BY received_at) AS place FROM arrivals
),
versions AS (
    SELECT a.* FROM numbered a
    LEFT JOIN numbered b ON a.building_id = b.building_id AND a.meter = b.meter AND a."timestamp" = b."timestamp" AND a.place = b.place + 1
    WHERE b.place IS NULL OR a.meter_reading IS DISTINCT FROM b.meter_reading
)
SELECT building_id, meter, "timestamp", meter_reading, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY building_id, meter, "timestamp" ORDER BY received_at) AS valid_to
FROM versions
"""
