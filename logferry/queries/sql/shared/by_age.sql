ORDER BY created_at NULLS FIRST, origin_seq NULLS FIRST, record_id
