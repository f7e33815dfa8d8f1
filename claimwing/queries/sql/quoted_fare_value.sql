SELECT
    score_id,
    quote_id,
    compensation_eur,
    coalesce(quotes.ticket_price_eur, ticket) AS ticket_price_eur,
    0.7 * p_delay * compensation_eur - coalesce(quotes.ticket_price_eur, ticket) - 95.96 AS ev,
    ev > 0 AS ev_profitable
FROM $priced_scores AS scored
LEFT JOIN (FROM fare_quotes WHERE isfinite(ticket_price_eur) AND ticket_price_eur > 0) AS quotes
    ON quotes.flight_id = scored.flight_id AND quoted_at < flight_date::TIMESTAMP
WHERE has_distance
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY quoted_at DESC, quotes.ticket_price_eur, quote_id) = 1
