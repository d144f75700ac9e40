WITH {{deliveries}}
SELECT * FROM faults
