-- The controller, one event at a time, for every link under every row of `policies`.
{{probes}},
transmissions AS (
    SELECT link_id, seq, row_number() OVER (PARTITION BY link_id ORDER BY seq) AS turn,
        if(attempted > 0, succeeded / attempted, NULL) AS rate,
        if(attempted > 0 AND succeeded > 0 AND seconds > 0, seconds / succeeded, NULL) AS timing
    FROM (SELECT DISTINCT * FROM link_transmissions)
),
trials AS (FROM policies, (SELECT link_id FROM probes UNION SELECT link_id FROM transmissions)),
speeds AS (
    SELECT policy_id, link_id, 0::BIGINT AS turn, -1e0 AS ema_mbps FROM trials
    UNION ALL
    SELECT policy_id, p.link_id, p.turn, CASE
        WHEN mbps IS NULL THEN 0
        WHEN ema_mbps < 0 THEN mbps
        ELSE mbps * speed_alpha + ema_mbps * (1 - speed_alpha)
    END
    FROM speeds s JOIN policies USING (policy_id)
    JOIN probes p ON p.link_id = s.link_id AND p.turn = s.turn + 1
),
sizes AS (
    SELECT policy_id, link_id, 0::BIGINT AS turn, '' AS action, -1e0 AS ema_seconds,
        initial_size::INT AS batch_size
    FROM trials
    UNION ALL
    SELECT policy_id, link_id, turn, move, average, least(max_size, greatest(min_size, CASE move
        WHEN 'loss' THEN n - ceil(n * (1 - keep_factor) * (1 + (1 - rate / ok_rate) * 1.5e0))
        WHEN 'slow' THEN n - ceil(n * (1 - keep_factor) * (ratio / over_factor))
        WHEN 'grow' THEN n + ceil(grow_step * (under_factor / ratio * 1.2e0))
        ELSE n
    END))::INT
    FROM (
        SELECT p.*, t.*, batch_size AS n,
            CASE
                WHEN timing IS NULL THEN ema_seconds
                WHEN ema_seconds < 0 THEN timing
                ELSE timing * duration_alpha + ema_seconds * (1 - duration_alpha)
            END AS average,
            average * n / target_seconds AS ratio,
            CASE
                WHEN rate IS NULL THEN 'skip'
                WHEN average < 0 THEN 'cold'
                WHEN rate < ok_rate THEN 'loss'
                WHEN ratio > over_factor THEN 'slow'
                WHEN ratio < under_factor THEN 'grow'
                ELSE 'hold'
            END AS move
        FROM sizes s JOIN policies p ON p.policy_id = s.policy_id
        JOIN transmissions t ON t.link_id = s.link_id AND t.turn = s.turn + 1
    )
),
link_states AS (
    SELECT policy_id, link_id, ema_mbps, ema_seconds, batch_size,
        if(ema_mbps > 0, batch_size, 0) AS effective_size
    FROM (FROM speeds QUALIFY turn = max(turn) OVER (PARTITION BY policy_id, link_id))
    JOIN (FROM sizes QUALIFY turn = max(turn) OVER (PARTITION BY policy_id, link_id))
        USING (policy_id, link_id)
)
