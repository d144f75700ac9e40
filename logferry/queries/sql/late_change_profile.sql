WITH {{coded_tables}},
records AS (
    SELECT company_id, (source_station_id <> {{nil}}) IS TRUE AS from_station,
        greatest((epoch_us(max(created_at) OVER below) - epoch_us(created_at)) / 1e6, 0) AS lateness
    FROM logged WHERE company_id IS NOT NULL AND origin_seq IS NOT NULL AND created_at IS NOT NULL
    WINDOW below AS (
        PARTITION BY company_id ORDER BY origin_seq
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT company_id, from_station, count(*) AS n_records,
    count(*) FILTER (lateness > 3600) AS n_over_hour,
    count(*) FILTER (lateness > 86400) AS n_over_day, max(lateness) AS max_late_seconds
FROM records GROUP BY ALL
