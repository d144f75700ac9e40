WITH RECURSIVE
bounded AS (
    SELECT *, greatest(coalesce(min_size, 1), 1) AS low,
        greatest(coalesce(max_size, 100), low + 1) AS high
    FROM link_policies WHERE coalesce(target_seconds, 5) > 0
),
policies AS (
    SELECT policy_id, coalesce(target_seconds, 5) AS target_seconds,
        low AS min_size, high AS max_size,
        least(greatest(coalesce(initial_size, high // 2), low), high) AS initial_size,
        least(greatest(coalesce(keep_factor, 0.9), 0.1), 0.99) AS keep_factor,
        greatest(coalesce(grow_step, 1), 1) AS grow_step,
        least(greatest(coalesce(ok_rate, 0.98), 0.5), 1) AS ok_rate,
        greatest(coalesce(over_factor, 1.2), 1) AS over_factor,
        least(greatest(coalesce(under_factor, 0.7), 0.1), 1) AS under_factor,
        least(greatest(coalesce(speed_alpha, 0.2), 0.01), 1) AS speed_alpha,
        least(greatest(coalesce(duration_alpha, 0.3), 0.01), 1) AS duration_alpha
    FROM bounded
),
{{link_states}}
SELECT policy_id, link_id, initial_size AS start_size, ema_mbps, ema_seconds, batch_size,
    effective_size
FROM link_states JOIN policies USING (policy_id)
