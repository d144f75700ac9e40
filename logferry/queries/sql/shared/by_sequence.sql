ORDER BY origin_seq NULLS FIRST, record_id
