WITH RECURSIVE
ties AS (
    SELECT DISTINCT branch_id AS a, secondary_branch_id AS b FROM change_log
    WHERE a <> {{nil}} AND b <> {{nil}}
      AND a IN (SELECT branch_id FROM branches) AND b IN (SELECT branch_id FROM branches)
),
both_ways AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached AS (
    SELECT branch_id AS origin, branch_id FROM branches
    UNION
    SELECT origin, b FROM reached JOIN both_ways ON a = branch_id
)
SELECT origin AS branch_id, min(reached.branch_id) AS group_id, count(*) AS n_branches,
    count(DISTINCT company_id) AS n_companies
FROM reached JOIN branches USING (branch_id) GROUP BY origin
