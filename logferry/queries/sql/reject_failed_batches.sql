WITH {{coded_tables}}, {{deliveries}}, {{outcomes}}
SELECT batch_id, verdict, message AS reason, body
FROM verdicts JOIN outcomes USING (batch_id) JOIN bodies USING (batch_id)
WHERE verdict <> 'accepted'
