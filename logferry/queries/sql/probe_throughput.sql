WITH {{probes}}
SELECT link_id, seq, ts, coalesce(mbps, -1) AS mbps FROM probes
