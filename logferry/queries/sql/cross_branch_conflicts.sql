WITH {{coded_tables}},
versions AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, table_id, row_key {{by_sequence}}) AS n
    FROM logged WHERE origin_seq IS NOT NULL AND created_at IS NOT NULL
)
SELECT v.record_id, p.record_id AS previous_record_id, company_id, table_id, row_key,
    v.branch_id, p.branch_id AS previous_branch_id,
    (epoch_us(v.created_at) - epoch_us(p.created_at)) / 1e6 AS gap_seconds
FROM versions v JOIN versions p USING (company_id, table_id, row_key)
WHERE v.n = p.n + 1 AND v.branch_id <> p.branch_id AND abs(gap_seconds) <= 3600
  AND (v.payload IS DISTINCT FROM p.payload OR v.is_delete IS DISTINCT FROM p.is_delete)
