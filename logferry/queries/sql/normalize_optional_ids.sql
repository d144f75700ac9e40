WITH {{deliveries}}
SELECT batch_id, pos, record_id, nullif(secondary_branch_id, {{nil}}) AS secondary_branch_id,
    nullif(source_station_id, {{nil}}) AS source_station_id
FROM kept
