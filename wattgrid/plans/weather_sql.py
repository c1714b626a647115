"""Reference SQL (DuckDB dialect) for the weather jobs."""

MEASURES = (
    "air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr",
    "sea_level_pressure", "wind_direction", "wind_speed",
)
MEAN_FILLED = ("air_temperature", "dew_temperature", "wind_direction", "wind_speed")
CARRIED = ("cloud_coverage", "sea_level_pressure", "precip_depth_1_hr")

_COLS = ", ".join(MEASURES)
_NULLS = ", ".join(f"CAST(NULL AS DOUBLE) AS {m}" for m in MEASURES)


def dense_ctes(table: str, sfx: str = "") -> str:
    """CTEs ``w``, ``grid``, ``missing`` and ``dense`` (table + missing rows); every
    CTE name carries the suffix ``sfx`` so two tables can be filled in one query."""
    return f"""w{sfx} AS (SELECT site_id, "timestamp", {_COLS} FROM {table}),
bounds{sfx} AS (
    SELECT max("timestamp") AS hi,
           (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 3600000000 AS k
    FROM w{sfx}
),
steps{sfx} AS (SELECT unnest(generate_series(0, (SELECT k FROM bounds{sfx}))) AS k),
grid{sfx} AS (
    SELECT s.site_id, b.hi - to_hours(CAST(st.k AS BIGINT)) AS "timestamp"
    FROM (SELECT DISTINCT site_id FROM w{sfx}) s, bounds{sfx} b, steps{sfx} st
),
missing{sfx} AS (
    SELECT g.site_id, g."timestamp" FROM grid{sfx} g
    WHERE NOT EXISTS (SELECT 1 FROM w{sfx} o WHERE o.site_id = g.site_id AND o."timestamp" = g."timestamp")
),
dense{sfx} AS (
    SELECT * FROM w{sfx}
    UNION ALL
    SELECT site_id, "timestamp", {_NULLS} FROM missing{sfx}
)"""


def fill_ctes(table: str, mean_cols=MEAN_FILLED, carried_cols=CARRIED, sfx: str = "") -> str:
    """``dense_ctes`` plus ``means`` and ``filled`` (all with suffix ``sfx``)."""
    cols = [*mean_cols, *carried_cols]
    avgs = ", ".join(f"avg({c}) AS {c}" for c in cols)
    plain = "".join(f", {c}" for c in mean_cols)
    carried = "".join(f", last_value({c} IGNORE NULLS) OVER o AS {c}" for c in carried_cols)
    window = " WINDOW o AS (ORDER BY site_id, d, m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)" if carried_cols else ""
    out = ", ".join(
        f"coalesce(x.{c}, c.{c}) AS {c}" if c in cols else f"x.{c}" for c in MEASURES
    )
    return f"""{dense_ctes(table, sfx)},
raw_means{sfx} AS (
    SELECT site_id, day("timestamp") AS d, month("timestamp") AS m, {avgs}
    FROM dense{sfx} GROUP BY 1, 2, 3
),
means{sfx} AS (SELECT site_id, d, m{plain}{carried} FROM raw_means{sfx}{window}),
filled{sfx} AS (
    SELECT x.site_id, x."timestamp", {out}
    FROM dense{sfx} x JOIN means{sfx} c
      ON x.site_id = c.site_id AND day(x."timestamp") = c.d AND month(x."timestamp") = c.m
)"""


def fill_weather_sql(table: str) -> str:
    return f"WITH {fill_ctes(table)}\nSELECT * FROM filled"


WEATHER_TIME_BOUNDS = """
SELECT 'weather_train' AS source, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 3600000000 + 1 AS n_hours
FROM weather_train
UNION ALL
SELECT 'weather_test', min("timestamp"), max("timestamp"),
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 3600000000 + 1
FROM weather_test
"""

SITE_HOUR_GRID = f"WITH {dense_ctes('weather_train')}\nSELECT site_id, \"timestamp\" FROM grid"

MISSING_WEATHER_HOURS = f"WITH {dense_ctes('weather_train')}\nSELECT site_id, \"timestamp\" FROM missing"

DENSIFY_WEATHER = f"WITH {dense_ctes('weather_train')}\nSELECT * FROM dense"

IMPUTE_WEATHER_GROUP_MEAN = f"WITH {fill_ctes('weather_train', MEAN_FILLED, ())}\nSELECT * FROM filled"

IMPUTE_WEATHER_GROUP_MEAN_FFILL = f"WITH {fill_ctes('weather_train', (), CARRIED)}\nSELECT * FROM filled"

FILL_WEATHER_TRAIN = fill_weather_sql("weather_train")

FILL_WEATHER_TEST = fill_weather_sql("weather_test")

SITE_DAY_MONTH_MEANS = f"""
SELECT site_id, CAST(day("timestamp") AS INTEGER) AS day, CAST(month("timestamp") AS INTEGER) AS month,
       {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM weather_test GROUP BY 1, 2, 3
"""

FORWARD_FILL_SITE_WEATHER = f"""
WITH per_instant AS (
    SELECT site_id, "timestamp", {", ".join(f"max({m}) AS {m}" for m in MEASURES)}
    FROM weather_train GROUP BY 1, 2
),
carried AS (
    SELECT site_id, "timestamp",
           {", ".join(f"last_value({m} IGNORE NULLS) OVER o AS p_{m}" for m in MEASURES)}
    FROM per_instant
    WINDOW o AS (PARTITION BY site_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT w.site_id, w."timestamp", {", ".join(f"coalesce(w.{m}, c.p_{m}) AS {m}" for m in MEASURES)}
FROM weather_train w JOIN carried c ON w.site_id = c.site_id AND w."timestamp" = c."timestamp"
"""


def _null_counts(source: str, rows: str, nulls: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT site_id, '{m}' AS measure, count(*) AS {rows}, count(*) FILTER (WHERE {m} IS NULL) AS {nulls} FROM {source} GROUP BY site_id"
        for m in MEASURES
    )
    return parts


WEATHER_FILL_COVERAGE = f"""
WITH {fill_ctes('weather_train')},
b AS ({_null_counts('weather_train', 'n_rows_before', 'n_null_before')}),
a AS ({_null_counts('filled', 'n_rows_after', 'n_null_after')})
SELECT b.site_id, b.measure, b.n_rows_before, b.n_null_before, a.n_rows_after, a.n_null_after
FROM b LEFT JOIN a ON b.site_id = a.site_id AND b.measure = a.measure
"""

WEATHER_DUPLICATE_KEYS = f"""
WITH v AS (
    SELECT 'weather_train' AS source, site_id, "timestamp", {_COLS}, count(*) AS c FROM weather_train GROUP BY ALL
    UNION ALL
    SELECT 'weather_test' AS source, site_id, "timestamp", {_COLS}, count(*) AS c FROM weather_test GROUP BY ALL
)
SELECT source, site_id, "timestamp", CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY 1, 2, 3 HAVING sum(c) > 1
"""

SITE_AIR_TEMPERATURE_PROFILE = """
WITH r AS (SELECT "timestamp", air_temperature FROM weather_test WHERE site_id = 0),
h AS (SELECT date_trunc('hour', "timestamp") AS p, avg(air_temperature) AS v FROM r GROUP BY 1),
d AS (SELECT date_trunc('day', "timestamp") AS p, avg(air_temperature) AS v FROM r GROUP BY 1),
hs AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 HOUR)) AS p FROM h),
ds AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS p FROM d)
SELECT 'hour' AS grain, hs.p AS period_start, h.v AS mean_air_temperature FROM hs LEFT JOIN h ON hs.p = h.p
UNION ALL
SELECT 'day', ds.p, d.v FROM ds LEFT JOIN d ON ds.p = d.p
"""

WEATHER_FILL_HOLDOUT_ERROR = """
WITH v AS (
    UNPIVOT (
        SELECT site_id, "timestamp" AS ts, day("timestamp") AS d, month("timestamp") AS m,
               air_temperature::DOUBLE AS air_temperature, cloud_coverage::DOUBLE AS cloud_coverage,
               dew_temperature::DOUBLE AS dew_temperature, precip_depth_1_hr::DOUBLE AS precip_depth_1_hr,
               sea_level_pressure::DOUBLE AS sea_level_pressure, wind_direction::DOUBLE AS wind_direction,
               wind_speed::DOUBLE AS wind_speed
        FROM weather_train
    ) ON air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr, sea_level_pressure, wind_direction, wind_speed
    INTO NAME measure VALUE value
),
instants AS (SELECT DISTINCT measure, site_id, d, m, ts FROM v),
others AS (
    SELECT i.measure, i.site_id, i.d, i.m, i.ts, avg(v.value) AS mean
    FROM instants i LEFT JOIN v ON v.measure = i.measure AND v.site_id = i.site_id AND v.d = i.d AND v.m = i.m AND v.ts <> i.ts
    GROUP BY ALL
),
earlier AS (
    SELECT measure, site_id, d, m, lag(avg(value)) OVER (PARTITION BY measure ORDER BY site_id, d, m) AS mean
    FROM v GROUP BY measure, site_id, d, m
),
tried AS (
    SELECT v.measure, v.value,
           CASE WHEN v.measure IN ('cloud_coverage', 'precip_depth_1_hr', 'sea_level_pressure')
                THEN coalesce(o.mean, e.mean) ELSE o.mean END AS estimate
    FROM v JOIN others o USING (measure, site_id, d, m, ts) JOIN earlier e USING (measure, site_id, d, m)
),
measures AS (
    SELECT unnest(['air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
                   'sea_level_pressure', 'wind_direction', 'wind_speed']) AS measure
)
SELECT measure, count(value) AS n_hidden, count(estimate) AS n_estimated,
       avg(abs(estimate - value)) AS mae, sqrt(avg((estimate - value) ** 2)) AS rmse
FROM measures LEFT JOIN tried USING (measure) GROUP BY measure
"""
