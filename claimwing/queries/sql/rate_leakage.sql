WITH keyed AS (
    UNPIVOT (SELECT airline_code, origin, destination, route, is_eligible FROM $build_features WHERE split = 'train')
    ON airline_code, origin, destination, route INTO NAME key_kind VALUE key_value
), common AS (
    SELECT *, count(*) OVER same_key AS n, sum(is_eligible) OVER same_key AS n_eligible
    FROM keyed
    WINDOW same_key AS (PARTITION BY key_kind, key_value)
    QUALIFY n >= 30
)
SELECT
    key_kind,
    count(DISTINCT key_value) AS n_values,
    count(*) AS n_flights,
    avg((is_eligible - n_eligible / n) ^ 2) AS fitted_brier,
    avg((is_eligible - (n_eligible - is_eligible) / (n - 1)) ^ 2) AS left_out_brier,
    var_pop(is_eligible) AS pooled_brier
FROM common
GROUP BY key_kind
