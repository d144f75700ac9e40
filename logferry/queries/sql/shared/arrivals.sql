arrivals AS (SELECT record_id, min(created_at) AS arrived_at FROM audit WHERE code = 5 GROUP BY ALL)
