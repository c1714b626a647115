"""Reference SQL of the drift report."""

from wattgrid.config import CATEGORICAL_FEATURES, FEATURES
from wattgrid.plans.feed_sql import SCORING_ONLY_CTES, TRAINING_CTES


def _values(table: str) -> str:
    """One row per feature and row of ``table``: the value as text and, for numbers, as a number."""
    number = lambda c: "NULL::DOUBLE" if c in CATEGORICAL_FEATURES else f"CAST({c} AS DOUBLE)"
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS label, {number(c)} AS v FROM {table}" for c in FEATURES)


_CATEGORIES = ", ".join(f"'{c}'" for c in CATEGORICAL_FEATURES)

FEATURE_DRIFT_REPORT = f"""
WITH {TRAINING_CTES},
{SCORING_ONLY_CTES},
trained_values AS ({_values('training')}),
scored_values AS ({_values('scoring')}),
spans AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM trained_values GROUP BY feature),
placed AS (
    SELECT side, feature, label IS NULL AS is_null,
           CASE WHEN label IS NULL OR feature IN ({_CATEGORIES}) THEN label
                WHEN lo IS NULL OR lo = hi THEN '0'
                ELSE CAST(CAST(greatest(0, least(9, floor((v - lo) / ((hi - lo) / 10)))) AS INTEGER) AS VARCHAR) END AS bin,
           feature NOT IN ({_CATEGORIES}) AND label IS NOT NULL AND (lo IS NULL OR v < lo OR v > hi) AS outside
    FROM (SELECT 't' AS side, * FROM trained_values UNION ALL SELECT 's' AS side, * FROM scored_values) JOIN spans USING (feature)
),
bins AS (
    SELECT feature, bin, is_null, count(*) FILTER (side = 't') AS nt, count(*) FILTER (side = 's') AS ns,
           count(*) FILTER (side = 's' AND outside) AS n_outside
    FROM placed GROUP BY ALL
),
shares AS (
    SELECT *, nt / (SELECT count(*) FROM training) AS p, ns / (SELECT count(*) FROM scoring) AS q,
           n_outside / (SELECT count(*) FROM scoring) AS o
    FROM bins
)
SELECT feature,
       sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS psi,
       sum(CASE WHEN feature IN ({_CATEGORIES}) AND nt = 0 AND NOT is_null THEN q ELSE o END) AS unseen_share,
       sum(CASE WHEN is_null THEN p ELSE 0 END) AS train_null_share,
       sum(CASE WHEN is_null THEN q ELSE 0 END) AS scoring_null_share
FROM shares GROUP BY feature
"""
