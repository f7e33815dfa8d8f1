SELECT
    record_id,
    ['carrier', 'cancelled', 'outlier', 'duplicate', 'missing_airport', 'negative_distance'][removed_by] AS reason,
    CASE WHEN removed_by = 4 THEN first_record_id END AS duplicate_of
FROM $record_verdicts
WHERE removed_by <= 6
