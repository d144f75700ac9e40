WITH {{coded_tables}},
records AS (
    SELECT company_id, record_id, origin_seq, (code IN (2, 3, 6)) IS TRUE AS settled
    FROM logged WHERE company_id IS NOT NULL AND origin_seq IS NOT NULL
),
blockers AS (
    SELECT company_id, record_id AS blocking_record_id, origin_seq AS blocking_seq
    FROM records WHERE NOT settled
    QUALIFY row_number() OVER (PARTITION BY company_id {{by_sequence}}) = 1
),
marked AS (
    SELECT *, max(if(origin_seq >= blocking_seq, NULL, origin_seq)) OVER (PARTITION BY company_id)
        AS watermark
    FROM records LEFT JOIN blockers USING (company_id)
)
SELECT company_id, blocking_record_id, blocking_seq, watermark,
    count(*) FILTER (origin_seq <= watermark) AS n_covered,
    count(*) FILTER (settled AND (origin_seq <= watermark) IS NOT TRUE) AS n_settled_beyond
FROM marked GROUP BY ALL
