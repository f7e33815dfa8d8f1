SELECT
    key_kind,
    key_value,
    count(*) AS n_train,
    sum(is_eligible)::BIGINT AS n_eligible,
    n_train < 30 AS uses_global,
    CASE WHEN uses_global THEN sum(n_eligible) OVER kind / sum(n_train) OVER kind ELSE n_eligible / n_train END AS rate
FROM $build_features UNPIVOT (key_value FOR key_kind IN (airline_code, origin, destination, route))
WHERE split = 'train'
GROUP BY key_kind, key_value
WINDOW kind AS (PARTITION BY key_kind)
