WITH {{coded_tables}}, {{held_versions}}
SELECT v.record_id, company_id, table_id, row_key, v.batch_id, v.origin_seq,
    max(earlier.origin_seq) AS newer_seq
FROM versions v JOIN versions earlier USING (company_id, table_id, row_key)
WHERE earlier.batch_id < v.batch_id AND earlier.origin_seq > v.origin_seq
GROUP BY ALL
