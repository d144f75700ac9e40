WITH {{deliveries}}
SELECT batch_id, verdict,
    (SELECT count(*) FROM items i WHERE i.batch_id = v.batch_id)::INT AS n_elements,
    (SELECT count(*) FROM faults f WHERE f.batch_id = v.batch_id)::INT AS n_faults
FROM verdicts v
