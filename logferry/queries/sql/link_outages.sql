WITH {{coded_tables}}, {{probes}},
numbered AS (
    SELECT *, lead(ts) OVER (PARTITION BY link_id ORDER BY seq) AS next_ts,
        turn - row_number() OVER (PARTITION BY link_id, mbps IS NULL ORDER BY seq) AS island
    FROM probes
),
outages AS (
    SELECT link_id, min(seq) AS start_seq, first(ts ORDER BY seq) AS started_at,
        count(*) AS n_probes, last(next_ts ORDER BY seq) AS ended_at
    FROM numbered WHERE mbps IS NULL GROUP BY link_id, island
)
SELECT outages.*, count(record_id) AS n_changes
FROM outages LEFT JOIN logged ON company_id = link_id
    AND created_at >= started_at AND created_at < coalesce(ended_at, TIMESTAMP 'infinity')
GROUP BY ALL
