WITH RECURSIVE {{probes}},
valid AS (
    SELECT link_id, mbps, row_number() OVER (PARTITION BY link_id ORDER BY seq) AS n
    FROM probes WHERE mbps IS NOT NULL
),
walk AS (
    SELECT link_id, unnest([0.05, 0.1, 0.2, 0.25, 0.35, 0.5, 0.75, 1]::DOUBLE[]) AS alpha, n,
        mbps AS average, NULL::DOUBLE AS miss
    FROM valid WHERE n = 1
    UNION ALL
    SELECT v.link_id, alpha, v.n, mbps * alpha + average * (1 - alpha), abs(mbps - average)
    FROM walk w JOIN valid v ON v.link_id = w.link_id AND v.n = w.n + 1
),
means AS (
    SELECT link_id, alpha, count(*) AS n_probes, avg(miss) AS mean_miss,
        avg(miss) <= min(avg(miss)) OVER (PARTITION BY link_id) + 1e-9 AS is_best
    FROM walk GROUP BY link_id, alpha
)
SELECT link_id, n_probes, min(alpha) FILTER (is_best) AS best_alpha,
    arg_min(mean_miss, alpha) FILTER (is_best) AS best_error,
    max(mean_miss) FILTER (alpha = 0.25) AS deployed_error
FROM means WHERE n_probes >= 10 GROUP BY ALL
