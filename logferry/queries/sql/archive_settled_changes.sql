WITH {{coded_tables}},
checked AS (
    SELECT *, code IN (2, 3, 6) AND created_at < {{now}} - INTERVAL 30 DAY AS moves FROM logged
)
SELECT record_id, if(moves, 'archive', 'live') AS destination,
    if(moves, created_at::DATE, NULL) AS archive_day
FROM checked
