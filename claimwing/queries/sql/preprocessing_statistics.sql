WITH train AS (
    SELECT * FROM $build_features WHERE split = 'train'
    -- One row without an id keeps every feature present.
    UNION ALL BY NAME
    SELECT NULL AS record_id
), cells AS (
    SELECT record_id, feature, value, median(value) OVER (PARTITION BY feature) AS fill
    FROM train UNPIVOT INCLUDE NULLS (value FOR feature IN (
        hour, day_of_week, month, day_of_year, is_weekend, is_summer, is_holiday_period, distance_km, aircraft_age,
        airline_delay_rate, origin_delay_rate, dest_delay_rate, route_delay_rate
    ))
)
SELECT
    feature,
    count(record_id) - count(value) AS n_missing,
    any_value(fill) AS fill_value,
    avg(filled) AS center,
    CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS spread,
    count(value) > 0 AS is_used
FROM (SELECT *, CASE WHEN record_id IS NOT NULL THEN coalesce(value, fill) END AS filled FROM cells)
GROUP BY feature
