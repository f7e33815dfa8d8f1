WITH latest AS (
    FROM $banded_scores
    WHERE flight_date IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY flight_id)
), offers AS (
    SELECT
        *,
        (flight_date - quoted_at::DATE)::INT AS days_ahead,
        row_number() OVER (PARTITION BY flight_id, quoted_at::DATE ORDER BY ticket_price_eur) = 1 AS is_cheapest
    FROM (SELECT DISTINCT * FROM fare_quotes WHERE isfinite(ticket_price_eur) AND ticket_price_eur > 0)
    JOIN latest USING (flight_id)
)
SELECT
    compensation_eur,
    days_ahead,
    count(DISTINCT flight_id) AS n_flights,
    count(*) AS n_quotes,
    avg(ticket_price_eur) AS mean_price_eur,
    avg(ticket_price_eur) FILTER (is_cheapest) AS mean_cheapest_eur
FROM offers
WHERE days_ahead > 0
GROUP BY ALL
