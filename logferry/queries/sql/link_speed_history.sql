WITH RECURSIVE {{deployed_policy}}, {{link_states}}
SELECT link_id, seq, coalesce(mbps, -1) AS mbps, ema_mbps, ema_mbps > 0 AS gate_open
FROM probes JOIN speeds USING (link_id, turn)
