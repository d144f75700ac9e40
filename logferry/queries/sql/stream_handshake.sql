WITH {{coded_tables}}, {{acks}},
counted AS (SELECT record_id, count(*) AS times_asked FROM asked GROUP BY ALL)
SELECT record_id, r.status_id AS old_status_id, {{answer}} AS status_id, times_asked
FROM counted JOIN change_log r USING (record_id) LEFT JOIN held USING (record_id)
