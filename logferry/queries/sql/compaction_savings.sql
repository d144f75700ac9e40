WITH {{coded_tables}},
limits AS (SELECT DISTINCT company_id, unnest([5, 20, 150, 200]) AS batch_size FROM branches),
{{claims}}
SELECT company_id, batch_size, count(DISTINCT batch_no) AS n_batches, count(*) AS n_claimed,
    count(pos) AS n_shipped, coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes_claimed,
    coalesce(sum(strlen(payload)) FILTER (next_code = 9), 0)::BIGINT AS bytes_shipped
FROM claims GROUP BY ALL
