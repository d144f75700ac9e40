WITH {{coded_tables}}, {{deliveries}}, {{added_records}}, {{outcomes}}
SELECT batch_id, result_code, run_code, message, n_kept,
    (SELECT count(*) FROM added WHERE added.batch_id = outcomes.batch_id) AS n_new,
    branch_id, station_id, interface_id
FROM outcomes
