"""Declared schemas of the input tables. Schemas are never inferred from the files.

Each comment gives the table's key. Rows with the same key are exact duplicates and may appear any number of
times. Measures, labels and foreign keys are nullable, and referential integrity is not guaranteed.
"""

_KEY_VALUE_ARRAY_TYPE = "array<struct<key: string, value: string>>"
_COLUMN_ARRAY_TYPE = (
    "array<struct<name: string, data_type: string, collation_name: string>>"
)

SCHEMAS = {
    # Completed warehouse jobs, which may be exported days late. Costs exclude child jobs. Key: job_id.
    "job_log": f"""
        job_id bigint, parent_job_id bigint, created_at timestamp_ntz, started_at timestamp_ntz,
        ended_at timestamp_ntz, exported_at timestamp_ntz, principal string, statement_type string,
        labels {_KEY_VALUE_ARRAY_TYPE}, query_text string, destination_table string, referenced_tables array<string>,
        bytes_processed bigint, bytes_billed bigint, slot_ms bigint, cache_hit boolean,
        error_reason string""",
    # Build invocations across all projects. `ended_at` is null for aborted runs. Key: run_id.
    "build_runs": """
        run_id string, project string, env string, command string, started_at timestamp_ntz,
        ended_at timestamp_ntz, full_refresh boolean, capture boolean""",
    # Per-node results of each run; `job_id` is the node's main job. Key: (run_id, node_id).
    "run_results": """
        run_id string, node_id string, resource_type string, model_name string, strategy string,
        status string, started_at timestamp_ntz, ended_at timestamp_ntz, job_id bigint,
        rows_inserted bigint, rows_updated bigint, failures bigint, message string""",
    # The manifest of seeds, models, snapshots and tests. Exactly one row per node_id.
    "project_nodes": f"""
        node_id string, project string, model_name string, resource_type string, strategy string,
        table_name string, depends_on array<string>, contract_enforced boolean,
        declared_columns {_COLUMN_ARRAY_TYPE}, built_columns {_COLUMN_ARRAY_TYPE}""",
    # Source tables declared by projects, and the nodes that declare a dependency on them. Exactly one row per node_id.
    "project_sources": "node_id string, project string, source_name string, table_name string, used_by array<string>",
    # Access audit log, with one row per table read by a build job. No key.
    "job_reads": "job_id bigint, table_name string, read_at timestamp_ntz",
    # Nightly full extracts of the CRM. Key: row_id, which increases in read order.
    "crm_accounts": """
        row_id bigint, extracted_at timestamp_ntz, account_id bigint, account_name string, email string,
        city string, segment string, score double, tags array<string>, last_seen_at timestamp_ntz""",
    # Full-row CDC records of invoice lines, arriving late and out of order. Key: change_id, increasing per line.
    "billing_changes": """
        change_id bigint, invoice_id bigint, line_no int, is_deleted boolean, account_id bigint,
        payer_email string, product string, status string, amount_cents bigint, booked_on date,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    # Raw lines of seed files and Spark event logs. Exactly one row per file and line_no (1-based).
    "csv_lines": "path string, line_no bigint, line string",
    "event_log_lines": "log_file string, line_no bigint, line string",
    # Report pages, their asset templates, their output directory listings, and the theme. No duplicates.
    "page_specs": f"""
        spec_id bigint, file_facts {_KEY_VALUE_ARRAY_TYPE}, inline_facts {_KEY_VALUE_ARRAY_TYPE},
        palette array<struct<variant: string, key: string, value: string>>, sections string""",
    "asset_templates": "template_id bigint, spec_id bigint, name string, kind string, template string",
    "published_files": "spec_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz",
    "theme_tokens": "variant string, ordinal int, token string, value string",
    # Text to wrap and escape, and orders and line items to validate. Only line items may have duplicates.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}
