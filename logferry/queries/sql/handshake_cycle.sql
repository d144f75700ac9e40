WITH {{coded_tables}}, {{fixed_limits}}, {{questions}},
answered AS (
    SELECT record_id, q.company_id, pos, held.batch_id IS NOT NULL AS at_receiver,
        {{answer}} AS status_id
    FROM questions q LEFT JOIN held USING (record_id)
    WHERE record_id <> {{nil}}
)
SELECT answered.*, code AS status_code FROM answered LEFT JOIN statuses USING (status_id)
