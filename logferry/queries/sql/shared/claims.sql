-- Every ready record in its batch, for each of its company's rows in `limits`.
cut AS (
    SELECT *, (row_number() OVER queue - 1) // batch_size AS batch_no
    FROM logged JOIN limits USING (company_id)
    WHERE code = 1
    WINDOW queue AS (PARTITION BY company_id, batch_size {{by_age}})
),
checked AS (
    SELECT *, CASE WHEN EXISTS (
        FROM cut newer
        WHERE newer.company_id = cut.company_id AND newer.batch_size = cut.batch_size
          AND newer.batch_no = cut.batch_no AND newer.table_id = cut.table_id
          AND newer.row_key = cut.row_key AND newer.origin_seq > cut.origin_seq
    ) THEN 6 ELSE 9 END AS next_code
    FROM cut
),
claims AS (
    SELECT *, if(next_code = 9, count_if(next_code = 9) OVER delivery - 1, NULL)::INT AS pos
    FROM checked
    WINDOW delivery AS (PARTITION BY company_id, batch_size, batch_no {{by_sequence}})
),
exported AS (FROM claims WHERE batch_no = 0 AND next_code = 9)
