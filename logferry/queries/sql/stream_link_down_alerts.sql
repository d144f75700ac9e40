WITH {{probes}},
streaks AS (
    SELECT *, turn - 1 - coalesce(max(turn) FILTER (mbps IS NOT NULL) OVER earlier, 0) AS n_before
    FROM probes
    WINDOW earlier AS (
        PARTITION BY link_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT link_id, seq, ts, if(mbps IS NULL, 'down', 'up') AS alert, greatest(n_before, 3) AS n_failed
FROM streaks WHERE if(mbps IS NULL, n_before = 2, n_before >= 3)
