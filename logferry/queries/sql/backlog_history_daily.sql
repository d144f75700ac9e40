WITH {{coded_tables}}, {{arrivals}},
records AS (
    SELECT company_id, created_at::DATE AS created, arrived_at::DATE AS delivered
    FROM logged LEFT JOIN arrivals USING (record_id)
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
      AND (arrived_at IS NOT NULL OR code IS DISTINCT FROM 6)
),
days AS (
    SELECT midnight::DATE AS day
    FROM generate_series(DATE '2023-12-07', DATE '2024-01-31', INTERVAL 1 DAY) AS series(midnight)
)
SELECT company_id, day, count(*) FILTER (created = day) AS n_created,
    count(*) FILTER (delivered = day) AS n_delivered,
    count(*) FILTER (created <= day AND (delivered <= day) IS NOT TRUE) AS n_outstanding
FROM records, days GROUP BY ALL
