WITH {{coded_tables}}, {{acks}},
chained AS (
    SELECT batch_id, pos, record_id,
        if(row_number() OVER chain = 1, logged.code, lag(s.code) OVER chain) AS previous_code,
        s.code AS new_code, lead(pos) OVER chain IS NULL AS is_last
    FROM answers LEFT JOIN statuses s USING (status_id) JOIN logged USING (record_id)
    WINDOW chain AS (PARTITION BY record_id ORDER BY batch_id, pos)
)
SELECT * FROM chained WHERE previous_code IN (3, 6, 7, 8) AND (new_code IN (3, 6, 7, 8)) IS NOT TRUE
