WITH eligible AS (
    SELECT *, greatest(delay_carrier, delay_weather, delay_nas, delay_security, delay_late_aircraft, 0) AS longest
    FROM $clean_flights
    WHERE is_eligible = 1
)
SELECT
    airline_code,
    CASE longest
        WHEN 0 THEN 'unknown'
        WHEN delay_carrier THEN 'carrier'
        WHEN delay_weather THEN 'weather'
        WHEN delay_nas THEN 'nas'
        WHEN delay_security THEN 'security'
        ELSE 'late_aircraft'
    END AS main_cause,
    count(*) AS n_flights,
    avg(delay_minutes) AS mean_delay,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY airline_code) AS share_pct
FROM eligible
GROUP BY airline_code, main_cause
