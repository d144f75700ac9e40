WITH {{coded_tables}},
gaps AS (
    SELECT company_id, origin_seq + 1 AS gap_start,
        lead(origin_seq) OVER (PARTITION BY company_id ORDER BY origin_seq) - 1 AS gap_end
    FROM held WHERE company_id IS NOT NULL AND origin_seq IS NOT NULL
    QUALIFY gap_start <= gap_end
)
SELECT g.*, gap_end - gap_start + 1 AS n_missing, count(*) FILTER (code = 6) AS n_superseded,
    count(record_id) FILTER (code IS DISTINCT FROM 6) AS n_other
FROM gaps g
LEFT JOIN logged r ON r.company_id = g.company_id AND origin_seq BETWEEN gap_start AND gap_end
GROUP BY ALL
