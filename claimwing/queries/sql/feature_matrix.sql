WITH features AS $build_features, scaled AS (
    SELECT record_id, map(list(feature), list((coalesce(value, fill_value) - center) / spread)) AS z
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (
        hour, day_of_week, month, day_of_year, is_weekend, is_summer, is_holiday_period, distance_km, aircraft_age,
        airline_delay_rate, origin_delay_rate, dest_delay_rate, route_delay_rate
    ))
    JOIN $preprocessing_statistics USING (feature)
    GROUP BY record_id
), seen AS (
    SELECT
        list(DISTINCT airline_code ORDER BY airline_code NULLS LAST) AS airlines,
        list(DISTINCT aircraft_type ORDER BY aircraft_type NULLS LAST) AS aircraft,
        list(DISTINCT departure_hour_bin ORDER BY departure_hour_bin NULLS LAST) AS hour_bins
    FROM features
    WHERE split = 'train'
)
SELECT
    record_id,
    split,
    is_eligible,
    z['hour'] AS z_hour,
    z['day_of_week'] AS z_day_of_week,
    z['month'] AS z_month,
    z['day_of_year'] AS z_day_of_year,
    z['is_weekend'] AS z_is_weekend,
    z['is_summer'] AS z_is_summer,
    z['is_holiday_period'] AS z_is_holiday_period,
    z['distance_km'] AS z_distance_km,
    z['aircraft_age'] AS z_aircraft_age,
    z['airline_delay_rate'] AS z_airline_delay_rate,
    z['origin_delay_rate'] AS z_origin_delay_rate,
    z['dest_delay_rate'] AS z_dest_delay_rate,
    z['route_delay_rate'] AS z_route_delay_rate,
    coalesce(list_position((SELECT airlines FROM seen), airline_code), 0) - 1 AS airline_slot,
    coalesce(list_position((SELECT aircraft FROM seen), aircraft_type), 0) - 1 AS aircraft_slot,
    coalesce(list_position((SELECT hour_bins FROM seen), departure_hour_bin), 0) - 1 AS hour_bin_slot
FROM features
JOIN scaled USING (record_id)
