WITH {{coded_tables}}, {{deliveries}}, {{added_records}}
SELECT *, false AS is_new FROM inbox
UNION ALL BY NAME
SELECT *, true AS is_new FROM added
