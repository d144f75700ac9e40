WITH {{probes}}
SELECT t.link_id, t.seq, succeeded / attempted AS success_rate, p.seq AS probe_seq, mbps,
    (epoch_us(t.ts) - epoch_us(p.ts)) / 1e6 AS probe_age_seconds
FROM link_transmissions t
LEFT JOIN probes p ON p.link_id = t.link_id AND mbps IS NOT NULL
    AND p.ts BETWEEN t.ts - INTERVAL 6 HOUR AND t.ts
WHERE attempted > 0
QUALIFY row_number() OVER (PARTITION BY t.link_id, t.seq ORDER BY p.ts DESC, p.seq DESC) = 1
