WITH {{coded_tables}}
SELECT * FROM sync_interfaces
