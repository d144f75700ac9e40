WITH {{coded_tables}}, {{deliveries}},
missing AS (
    SELECT record_id, company_id, code AS old_code,
        record_id IN (SELECT record_id FROM kept) AS in_flight
    FROM logged ANTI JOIN inbox USING (record_id)
    WHERE company_id IS NOT NULL AND record_id <> {{nil}} AND code IN (5, 9)
)
SELECT *, if(in_flight, old_code, 1) AS new_code FROM missing
