WITH verdicts AS $record_verdicts, counted AS (
    SELECT
        rule_no::INT AS rule_no,
        (SELECT count(*) FROM verdicts WHERE removed_by >= rule_no) AS rows_in,
        (SELECT count(*) FROM verdicts WHERE removed_by = rule_no) AS rows_removed,
        (SELECT count(*) FROM verdicts WHERE removed_by > rule_no) AS rows_out
    FROM range(1, 7) AS rules (rule_no)
)
SELECT
    ['carrier', 'cancelled', 'outlier', 'duplicate', 'missing_airport', 'negative_distance'][rule_no] AS rule_name,
    *,
    coalesce(100.0 * rows_removed / nullif(rows_in, 0), 0) AS removed_pct
FROM counted
