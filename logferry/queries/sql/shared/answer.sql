CASE
        WHEN held.batch_id IS NULL THEN (SELECT status_id FROM statuses WHERE code = 5)
        WHEN held.code = 5 THEN (SELECT status_id FROM statuses WHERE code = 2)
        ELSE held.status_id
    END
