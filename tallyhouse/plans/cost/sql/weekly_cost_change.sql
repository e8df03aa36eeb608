WITH pieces AS (
    SELECT coalesce(project, '(unlabelled)') AS shown_project, coalesce(resource_type, '(unlabelled)'),
           coalesce(model_name, '(unlabelled)'), date_trunc('week', job_date)::DATE + days_later AS week,
           count(*) FILTER (days_later = 0) AS n, count(*) FILTER (days_later = 7) AS n_before,
           coalesce(sum(bytes_billed) FILTER (days_later = 0), 0) AS bytes,
           coalesce(sum(bytes_billed) FILTER (days_later = 7), 0) AS bytes_before
    FROM (SELECT *, unnest([0, 7]) AS days_later FROM jobs)
    GROUP BY ALL
), projects AS (
    SELECT week, shown_project AS project, sum(bytes)::BIGINT AS bytes_billed,
           sum(bytes_before)::BIGINT AS previous_bytes,
           coalesce(sum(bytes) FILTER (n_before = 0), 0)::BIGINT AS from_new,
           -coalesce(sum(bytes_before) FILTER (n = 0), 0)::BIGINT AS from_retired,
           coalesce(sum((n - n_before) * (bytes_before // nullif(n_before, 0))) FILTER (n > 0), 0)::BIGINT
               AS from_volume
    FROM pieces
    WHERE week > (SELECT min(job_date) FROM jobs) AND week <= (SELECT max(job_date) FROM jobs)
    GROUP BY ALL
)
SELECT *, bytes_billed - previous_bytes - from_new - from_retired - from_volume AS from_size FROM projects
