WITH {{coded_tables}},
contacts AS (
    SELECT *, (SELECT count(*) FROM audit a WHERE a.run_id = r.run_id AND a.code = 5) AS n_imports,
        created_at > lag(created_at) OVER (PARTITION BY station_id ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM runs r WHERE created_at IS NOT NULL AND station_id <> {{nil}}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY created_at) AS n
    FROM contacts
),
sessions AS (
    SELECT station_id, min(created_at) AS started_at, max(created_at) AS ended_at,
        count(*) AS n_runs, count(*) FILTER (code = 0) AS n_failed,
        sum(n_imports)::BIGINT AS n_records
    FROM numbered GROUP BY station_id, n
)
SELECT *, (epoch_us(started_at) - epoch_us(lag(ended_at) OVER station)) / 1e6 AS silent_seconds
FROM sessions WINDOW station AS (PARTITION BY station_id ORDER BY started_at)
