WITH {{probes}}
SELECT link_id, seq, ts, mbps, median(mbps) OVER recent AS baseline_mbps
FROM probes WHERE mbps IS NOT NULL
WINDOW recent AS (PARTITION BY link_id ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND mbps < baseline_mbps / 4
