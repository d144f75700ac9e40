WITH RECURSIVE {{deployed_policy}}, {{link_states}},
ends AS (
    SELECT link_id, max(seq) AS last_seq
    FROM (SELECT link_id, seq FROM probes UNION SELECT link_id, seq FROM transmissions) GROUP BY ALL
)
SELECT * EXCLUDE (policy_id) FROM link_states JOIN ends USING (link_id)
