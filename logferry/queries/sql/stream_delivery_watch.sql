WITH {{coded_tables}}
SELECT e.audit_id, e.record_id, e.created_at AS exported_at, min(i.created_at) AS imported_at,
    CASE
        WHEN imported_at IS NULL THEN 'missing'
        WHEN imported_at <= e.created_at + INTERVAL 600 SECOND THEN 'on_time'
        ELSE 'late'
    END AS outcome
FROM audit e
LEFT JOIN audit i ON i.record_id = e.record_id AND i.code = 5
    AND i.created_at >= e.created_at - INTERVAL 60 SECOND
WHERE e.code = 1
GROUP BY e.audit_id, e.record_id, e.created_at
