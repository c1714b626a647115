"""Reference SQL of the search candidates; parameters: seed, trial and many."""

SEARCH_CANDIDATES = """
WITH space(name, low, high) AS (
  VALUES ('num_leaves', 1000.0::DOUBLE, 1280.0::DOUBLE), ('feature_fraction', 0.7, 0.9), ('bagging_fraction', 0.8, 1.0),
    ('max_depth', 10.0, 11.0), ('lambda_l1', 2.0, 5.0), ('lambda_l2', 2.0, 5.0), ('min_split_gain', 0.001, 0.1),
    ('min_child_weight', 5.0, 50.0), ('learning_rate', 0.05, 0.07)
), drawn AS (
  SELECT candidate, name, low + ('0x' || left(md5(concat_ws(':', $seed, $trial, candidate, name)), 13))::BIGINT / 4503599627370496.0::DOUBLE * (high - low) AS value
  FROM range($many) AS c(candidate), space
)
SELECT candidate, max(value) FILTER (name = 'num_leaves') AS num_leaves, max(value) FILTER (name = 'feature_fraction') AS feature_fraction,
  max(value) FILTER (name = 'bagging_fraction') AS bagging_fraction, max(value) FILTER (name = 'max_depth') AS max_depth,
  max(value) FILTER (name = 'lambda_l1') AS lambda_l1, max(value) FILTER (name = 'lambda_l2') AS lambda_l2,
  max(value) FILTER (name = 'min_split_gain') AS min_split_gain, max(value) FILTER (name = 'min_child_weight') AS min_child_weight,
  max(value) FILTER (name = 'learning_rate') AS learning_rate
FROM drawn GROUP BY candidate
"""
