WITH keyed AS (
    SELECT *, count(*) FILTER (split = 'train') OVER (PARTITION BY key_kind, key_value) AS n_train
    FROM $build_features UNPIVOT (key_value FOR key_kind IN (airline_code, origin, destination, route))
)
SELECT
    split,
    key_kind,
    count(*) AS n_rows,
    count(*) FILTER (n_train >= 30) AS n_own,
    count(*) FILTER (n_train BETWEEN 1 AND 29) AS n_rare,
    count(*) FILTER (n_train = 0) AS n_unseen,
    count(DISTINCT key_value) AS n_values,
    count(DISTINCT key_value) FILTER (n_train = 0) AS n_unseen_values
FROM keyed
GROUP BY split, key_kind
