-- The JSON elements of `bodies`. `items` is null for an invalid body.
parsed AS (
    SELECT * EXCLUDE (body), CASE
        WHEN body IS NULL THEN []::JSON[]
        WHEN NOT json_valid(body) THEN NULL
        WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    END AS items
    FROM bodies
),
items AS (
    SELECT batch_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM parsed
)
