versions AS (
    FROM held
    WHERE company_id IS NOT NULL AND table_id IS NOT NULL AND row_key IS NOT NULL
      AND origin_seq IS NOT NULL
)
