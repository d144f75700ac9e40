added AS (
    SELECT * EXCLUDE (pos) REPLACE (
        nullif(secondary_branch_id, {{nil}}) AS secondary_branch_id,
        nullif(source_station_id, {{nil}}) AS source_station_id,
        (SELECT status_id FROM statuses WHERE code = 5) AS status_id
    )
    FROM kept ANTI JOIN inbox USING (record_id)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY batch_id, origin_seq NULLS FIRST, pos
    ) = 1
)
