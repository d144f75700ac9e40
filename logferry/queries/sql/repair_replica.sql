WITH {{coded_tables}},
newest AS (
    SELECT company_id, table_id, row_key, record_id, origin_seq FROM logged
    WHERE code IS DISTINCT FROM 1 AND origin_seq IS NOT NULL
        AND company_id IS NOT NULL AND table_id IS NOT NULL AND row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, table_id, row_key ORDER BY origin_seq DESC, record_id DESC) = 1
),
received AS (SELECT company_id, table_id, row_key, max(origin_seq) AS receiver_seq FROM held GROUP BY ALL)
SELECT *, CASE
    WHEN record_id = {{nil}} THEN 'no_id'
    WHEN record_id IN (SELECT record_id FROM inbox) THEN 'blocked'
    ELSE 'repaired'
END AS outcome
FROM newest LEFT JOIN received USING (company_id, table_id, row_key)
WHERE receiver_seq IS NULL OR receiver_seq < origin_seq
