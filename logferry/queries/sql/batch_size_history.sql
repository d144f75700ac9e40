WITH RECURSIVE {{deployed_policy}}, {{link_states}}
SELECT link_id, seq, action, rate AS success_rate, timing AS seconds_per_record, ema_seconds,
    batch_size
FROM transmissions JOIN sizes USING (link_id, turn)
