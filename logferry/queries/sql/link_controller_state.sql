WITH RECURSIVE {{deployed_policy}}, {{link_states}}
SELECT * EXCLUDE (policy_id) FROM link_states
