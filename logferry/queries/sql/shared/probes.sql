-- Each probe once, numbered within its link; `mbps` is null unless it is valid.
probes AS (
    SELECT link_id, seq, ts, row_number() OVER (PARTITION BY link_id ORDER BY seq) AS turn,
        if(ok AND seconds > 0.001 AND n_bytes > 0, n_bytes / 131072 / seconds, NULL) AS mbps
    FROM (SELECT DISTINCT * FROM link_probes)
)
