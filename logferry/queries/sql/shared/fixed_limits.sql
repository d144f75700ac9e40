limits AS (SELECT DISTINCT company_id, 200 AS batch_size FROM branches)
