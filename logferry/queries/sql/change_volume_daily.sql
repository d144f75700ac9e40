WITH {{coded_tables}},
volumes AS (
    SELECT company_id, table_id, created_at::DATE AS day, count(*) AS n_changes,
        count(*) FILTER (is_delete) AS n_deletes, count(DISTINCT row_key) AS n_rows,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM logged WHERE company_id IS NOT NULL AND table_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_changes / sum(n_changes) OVER (PARTITION BY company_id, day) AS day_share FROM volumes
