WITH {{coded_tables}},
levels AS (
    SELECT 'company_status' AS level, company_id, code, payload FROM logged
    UNION ALL SELECT 'company', company_id, NULL, payload FROM logged
    UNION ALL SELECT 'status', NULL, code, payload FROM logged
    UNION ALL SELECT 'all', NULL, NULL, payload FROM logged
),
labelled AS (
    SELECT code, [entry.label FOR entry IN labels IF entry.lang = 'en'][1] AS label
    FROM code_catalog WHERE kind = 'record_status'
)
SELECT level, company_id, code AS status_code, label, count(*) AS n_records,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM levels LEFT JOIN labelled USING (code) GROUP BY ALL
