WITH {{coded_tables}}, {{deliveries}}, {{added_records}}
SELECT * EXCLUDE (batch_id), batch_id FROM added
