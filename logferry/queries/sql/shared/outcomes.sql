-- What the import makes of each delivery.
first_faults AS (
    SELECT batch_id,
        'Element ' || pos || if(field = '', '', ', field ' || field) || ': ' || reason AS message
    FROM faults
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY pos, list_position([
        'record_id', 'origin_seq', 'table_id', 'created_at', 'created_by', 'branch_id',
        'logical_branch_id', 'is_delete', 'replication_type', 'station_only',
        'secondary_branch_id', 'source_station_id', 'status_id'
    ], field)) = 1
),
kept_counts AS (
    SELECT batch_id, count(*) AS n_kept, first(branch_id ORDER BY pos) AS branch_id,
        first(source_station_id ORDER BY pos) AS station_id
    FROM kept GROUP BY batch_id
),
outcomes AS (
    SELECT batch_id,
        CASE verdict WHEN 'invalid' THEN 0 WHEN 'failed' THEN 2 ELSE 1 END AS result_code,
        CASE verdict WHEN 'failed' THEN 0 WHEN 'accepted' THEN if(n_kept > 0, 2, 3) END AS run_code,
        if(verdict = 'invalid', 'Invalid JSON', coalesce(message, '')) AS message,
        coalesce(n_kept, 0) AS n_kept, branch_id, station_id,
        if(verdict = 'invalid', NULL, (SELECT max(interface_id) FROM sync_interfaces))
            AS interface_id
    FROM verdicts LEFT JOIN first_faults USING (batch_id) LEFT JOIN kept_counts USING (batch_id)
)
