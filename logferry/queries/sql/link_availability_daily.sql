WITH {{probes}},
periods AS (SELECT *, lead(ts) OVER (PARTITION BY link_id ORDER BY ts, seq) AS next_ts FROM probes),
days AS (
    SELECT *, unnest(generate_series(ts::DATE, next_ts::DATE, INTERVAL 1 DAY)) AS midnight
    FROM periods
),
pieces AS (
    SELECT link_id, midnight::DATE AS day, mbps IS NOT NULL AS is_up,
        epoch_us(least(next_ts, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(ts, midnight))
            AS micros
    FROM days
)
SELECT link_id, day, sum(if(is_up, micros, 0)) / 1e6 AS up_seconds,
    sum(if(is_up, 0, micros)) / 1e6 AS down_seconds,
    up_seconds / (up_seconds + down_seconds) AS availability
FROM pieces GROUP BY link_id, day HAVING sum(micros) > 0
