SELECT record_id, branch_id, company_id
FROM change_log JOIN branches USING (branch_id) WHERE company_id IS NOT NULL
