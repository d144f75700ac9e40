SELECT DISTINCT link_id, seq, succeeded / attempted AS success_rate,
    if(succeeded > 0 AND seconds > 0, seconds / succeeded, NULL) AS seconds_per_record
FROM link_transmissions WHERE attempted > 0
