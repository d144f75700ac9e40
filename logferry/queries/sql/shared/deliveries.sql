-- The faults and verdict of each delivery, and the records of the accepted ones.
bodies AS (SELECT DISTINCT batch_id, body FROM change_batches),
body_hashes AS (SELECT batch_id, coalesce(md5(body), '') AS body_hash FROM bodies),
{{body_elements}},
texts AS (
    SELECT batch_id, pos,
        item ->> 'SSReplicationDataUID' AS record_id,
        item ->> 'OriginSequenceNumber' AS origin_seq,
        item ->> 'SSTableUID' AS table_id,
        item ->> 'PrimaryKey' AS primary_key,
        item ->> 'DataRecord' AS payload,
        item ->> 'CreateDate' AS created_at,
        item ->> 'CreateUserUID' AS created_by,
        item ->> 'MDBranchUID' AS branch_id,
        item ->> 'MDLogicalBranchUID' AS logical_branch_id,
        item ->> 'IsDelete' AS is_delete,
        item ->> 'SSDataReplicationType' AS replication_type,
        item ->> 'IsOnlyToDisconnectedBuyingStation' AS station_only,
        item ->> 'MDSecondaryBranchUID' AS secondary_branch_id,
        item ->> 'MDDisconnectedBuyingStationSourceUID' AS source_station_id,
        item ->> 'SSReplicationStatusUID' AS status_id
    FROM items
),
value_checks AS (
    SELECT batch_id, pos, field, CASE
        WHEN field IN ('origin_seq', 'created_by') THEN if(
            text SIMILAR TO '-?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL, NULL, 'bad_number')
        WHEN field IN ('is_delete', 'station_only') THEN if(
            text IN ('true', 'false', '1', '0'), NULL, 'bad_boolean')
        WHEN field = 'created_at' THEN if(
            text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            AND try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL, NULL, 'bad_time')
        ELSE if(text SIMILAR TO {{guid}}, NULL, 'bad_guid')
    END AS reason
    FROM texts UNPIVOT (text FOR field IN (
        record_id, origin_seq, table_id, created_at, created_by, branch_id, logical_branch_id,
        is_delete, replication_type, station_only, secondary_branch_id, source_station_id, status_id
    ))
),
faults AS (
    FROM value_checks WHERE reason IS NOT NULL
    UNION ALL SELECT batch_id, pos, '', 'not_object' FROM items
        WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT batch_id, -1, '', 'invalid_json' FROM parsed WHERE items IS NULL
),
verdicts AS (
    SELECT batch_id, CASE
        WHEN items IS NULL THEN 'invalid'
        WHEN batch_id IN (SELECT batch_id FROM faults) THEN 'failed'
        ELSE 'accepted'
    END AS verdict
    FROM parsed
),
decoded AS (
    SELECT * REPLACE (
        lower(record_id) AS record_id,
        try_cast(origin_seq AS BIGINT) AS origin_seq,
        lower(table_id) AS table_id,
        try_cast(regexp_extract(created_at, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) AS created_at,
        try_cast(created_by AS BIGINT) AS created_by,
        lower(branch_id) AS branch_id,
        lower(logical_branch_id) AS logical_branch_id,
        is_delete IN ('true', '1') AS is_delete,
        lower(replication_type) AS replication_type,
        station_only IN ('true', '1') AS station_only,
        lower(secondary_branch_id) AS secondary_branch_id,
        lower(source_station_id) AS source_station_id,
        lower(status_id) AS status_id
    )
    FROM texts ANTI JOIN faults USING (batch_id)
),
kept AS (FROM decoded WHERE record_id <> {{nil}})
