{{deployed_policy}},
{{link_states}},
limits AS (
    SELECT link_id AS company_id, effective_size AS batch_size
    FROM link_states WHERE effective_size > 0
)
