open_runs AS (
    SELECT company_id, run_id, created_at AS opened_at,
        count(*) OVER (PARTITION BY company_id) AS n_open
    FROM runs JOIN sync_interfaces USING (interface_id)
    WHERE code = 1
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY created_at DESC NULLS LAST, run_id DESC
    ) = 1
)
