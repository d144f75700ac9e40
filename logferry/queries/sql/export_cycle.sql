WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT company_id, pos, record_id, origin_seq, coalesce(table_id, {{nil}}) AS table_id,
    primary_key, payload, created_at, created_by, branch_id,
    coalesce(logical_branch_id, {{nil}}) AS logical_branch_id, is_delete,
    coalesce(replication_type, {{nil}}) AS replication_type, station_only,
    coalesce(secondary_branch_id, {{nil}}) AS secondary_branch_id,
    coalesce(source_station_id, {{nil}}) AS source_station_id, status_id
FROM exported
