WITH features AS (
    FROM $build_features
), cells AS (
    SELECT split, feature, number
    FROM features UNPIVOT INCLUDE NULLS (number FOR feature IN (
        hour, day_of_week, month, day_of_year, is_weekend, is_summer, is_holiday_period, distance_km, aircraft_age,
        airline_delay_rate, origin_delay_rate, dest_delay_rate, route_delay_rate
    ))
    UNION ALL BY NAME
    SELECT split, feature, category
    FROM features UNPIVOT INCLUDE NULLS (category FOR feature IN (airline_code, aircraft_type, departure_hour_bin))
), tallies AS (
    SELECT
        later.split, feature, number, category,
        number IS NOT NULL OR category IS NOT NULL AS is_known,
        count(*) FILTER (cells.split = 'train') AS in_train,
        count(*) FILTER (cells.split = later.split) AS in_split
    FROM (SELECT DISTINCT split FROM features WHERE split <> 'train') AS later, cells
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        CASE WHEN is_known THEN
            in_train / nullif(sum(in_train) OVER alike, 0) - in_split / nullif(sum(in_split) OVER alike, 0)
        END AS gap
    FROM tallies
    WINDOW alike AS (PARTITION BY split, feature, is_known)
)
SELECT
    split,
    feature,
    sum(if(is_known, in_train, 0))::BIGINT AS n_train,
    sum(if(is_known, in_split, 0))::BIGINT AS n_split,
    1 - n_train / nullif(sum(in_train), 0) AS train_null_share,
    1 - n_split / sum(in_split) AS split_null_share,
    if(count(number) > 0, max(abs(running_gap)), sum(abs(gap)) / 2) AS drift
FROM (SELECT *, sum(gap) OVER (PARTITION BY split, feature ORDER BY number) AS running_gap FROM shares)
GROUP BY split, feature
