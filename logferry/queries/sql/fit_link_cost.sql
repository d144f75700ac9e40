SELECT link_id, count(*) AS n_samples, regr_intercept(seconds, attempted) AS overhead_seconds,
    regr_slope(seconds, attempted) AS record_seconds,
    if(record_seconds > 1e-6, (4 - overhead_seconds) / record_seconds, NULL) AS target_size
FROM (SELECT DISTINCT * FROM link_transmissions)
WHERE attempted > 0 AND succeeded = attempted AND seconds > 0
GROUP BY link_id HAVING count(DISTINCT attempted) > 1
