WITH flown AS (
    SELECT *, delay_minutes >= 180 AS delayed, 0.7 * delayed::INT * compensation_eur - ticket - 95.96 AS profit
    FROM $banded_scores
    WHERE NOT isnan(delay_minutes)
), candidates AS (
    SELECT
        model,
        compensation_eur,
        ticket::DOUBLE AS ticket_price_eur,
        p_delay AS threshold,
        count(*) OVER downwards AS val_bought,
        (sum(profit) OVER downwards)::DOUBLE AS val_profit
    FROM flown
    WHERE split = 'val'
    WINDOW downwards AS (PARTITION BY model, compensation_eur ORDER BY p_delay DESC)
), tuned AS (
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY model, compensation_eur ORDER BY val_profit DESC, threshold DESC) = 1
)
SELECT
    tuned.*,
    count(profit) AS test_bought,
    count(*) FILTER (delayed) AS test_delayed,
    coalesce(sum(profit), 0)::DOUBLE AS test_profit
FROM tuned
LEFT JOIN flown
    ON flown.model = tuned.model
    AND flown.compensation_eur = tuned.compensation_eur
    AND split = 'test'
    AND p_delay >= threshold
GROUP BY ALL
