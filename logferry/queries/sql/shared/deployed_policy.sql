policies AS (
    SELECT 0 AS policy_id, 4e0 AS target_seconds, 5 AS min_size, 150 AS max_size,
        20 AS initial_size, 0.85e0 AS keep_factor, 2e0 AS grow_step, 0.95e0 AS ok_rate,
        1.3e0 AS over_factor, 0.6e0 AS under_factor, 0.25e0 AS speed_alpha, 0.35e0 AS duration_alpha
)
