-- Cleaned-up inputs that every file in a sql/ folder may use by name.
WITH jobs AS (
    SELECT *,
           created_at::DATE AS job_date,
           list_filter(labels, lambda l: l.key = 'app')[1].value AS app,
           list_filter(labels, lambda l: l.key = 'project')[1].value AS project,
           list_filter(labels, lambda l: l.key = 'env')[1].value AS env,
           list_filter(labels, lambda l: l.key = 'resource_type')[1].value AS resource_type,
           list_filter(labels, lambda l: l.key = 'model_name')[1].value AS model_name
    FROM (SELECT DISTINCT ON (job_id) * FROM job_log)
), runs AS (
    SELECT DISTINCT * FROM build_runs
), results AS (
    SELECT DISTINCT * FROM run_results
), costed_results AS (
    SELECT * FROM results LEFT JOIN (
        WITH RECURSIVE beneath(named, job_id) AS (
            SELECT job_id, job_id FROM jobs
            UNION SELECT named, j.job_id FROM beneath b JOIN job_log j ON j.parent_job_id = b.job_id
        )
        SELECT named AS job_id, sum(bytes_billed) AS bytes_billed, sum(slot_ms) AS slot_ms
        FROM beneath JOIN jobs USING (job_id)
        GROUP BY named
    ) USING (job_id)
), edges AS (
    SELECT DISTINCT node_id, parent_id
    FROM (SELECT node_id, unnest(depends_on) AS parent_id FROM project_nodes)
    WHERE parent_id IN (SELECT node_id FROM project_nodes)
), declared_columns AS (
    SELECT DISTINCT ON (node_id, c.name) node_id, c.*
    FROM (SELECT node_id, unnest(declared_columns) AS c, generate_subscripts(declared_columns, 1) AS n
          FROM project_nodes)
    WHERE c.name IS NOT NULL
    ORDER BY n
), built_columns AS (
    SELECT DISTINCT ON (node_id, c.name) node_id, c.*
    FROM (SELECT node_id, unnest(built_columns) AS c, generate_subscripts(built_columns, 1) AS n
          FROM project_nodes)
    WHERE c.name IS NOT NULL
    ORDER BY n
), extract_rows AS (
    SELECT DISTINCT ON (row_id) *, struct_pack(account_name, email, city, segment, score, tags) AS state
    FROM crm_accounts
), nights AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS night
    FROM (SELECT DISTINCT extracted_at FROM crm_accounts)
), deliveries AS (
    SELECT * FROM extract_rows JOIN nights USING (extracted_at)
    WHERE account_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, extracted_at)
), accounts AS (
    SELECT * FROM deliveries QUALIFY night = max(night) OVER (PARTITION BY account_id)
), changes AS (
    SELECT DISTINCT * FROM billing_changes
), live_lines AS (
    SELECT * FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id, line_no) AND NOT is_deleted
), lines_at_last_build AS (
    SELECT * FROM changes
    WHERE received_at < TIMESTAMP '2025-03-27'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id, line_no) AND NOT is_deleted
), seed_fields AS (
    SELECT path, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){4}') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
           ) END AS f
    FROM csv_lines
    WHERE line_no <> 1 AND line <> ''
), seed_records AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'bad_shape'
                WHEN ends_with(path, '/billing.csv') AND f[3] IS NOT NULL
                     AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)
                    THEN 'bad_amount'
                WHEN f[4] IS NOT NULL
                     AND NOT (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND coalesce(try_cast(f[4] AS DATE) >= DATE '0001-01-01', false))
                    THEN 'bad_date'
           END AS fault
    FROM seed_fields
), seed_files AS (
    SELECT path,
           CASE WHEN header IS NULL THEN 'unknown_seed'
                WHEN NOT bool_or(line_no = 1 AND line = header) THEN 'bad_header'
                WHEN path IN (SELECT path FROM seed_records WHERE fault IS NOT NULL) THEN 'bad_rows'
                ELSE 'loaded'
           END AS status
    FROM (SELECT *,
                 CASE WHEN ends_with(path, '/crm.csv') THEN 'account_ref,account_name,segment,opened_on'
                      WHEN ends_with(path, '/billing.csv') THEN 'invoice_ref,account_ref,amount_cents,booked_on'
                 END AS header
          FROM csv_lines)
    GROUP BY path, header
), palette_entries AS (
    SELECT spec_id, e.variant, lower(e.key) AS token, e.value, n
    FROM (SELECT spec_id, unnest(palette) AS e, generate_subscripts(palette, 1) AS n FROM page_specs)
    WHERE e.variant IS NOT NULL AND e.key IS NOT NULL AND e.value IS NOT NULL
), spec_json AS (
    SELECT spec_id, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS spec
    FROM (SELECT spec_id, try_cast(sections AS JSON) AS parsed FROM page_specs)
)
