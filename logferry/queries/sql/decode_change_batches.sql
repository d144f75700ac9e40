WITH {{deliveries}}
SELECT * FROM decoded
