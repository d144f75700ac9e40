WITH {{coded_tables}}, {{arrivals}},
lags AS (
    SELECT company_id, arrived_at::DATE AS day,
        (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS seconds
    FROM held JOIN arrivals USING (record_id)
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
),
sorted AS (SELECT company_id, day, list(seconds ORDER BY seconds) AS lags FROM lags GROUP BY ALL)
SELECT company_id, day, len(lags) AS n_records,
    lags[(50 * n_records + 99) // 100] AS p50_seconds,
    lags[(95 * n_records + 99) // 100] AS p95_seconds,
    lags[(99 * n_records + 99) // 100] AS p99_seconds,
    lags[-1] AS max_seconds, len([s FOR s IN lags IF s > 3600]) AS n_over_hour
FROM sorted
