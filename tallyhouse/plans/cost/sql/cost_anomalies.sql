WITH daily AS (
    SELECT project, model_name, job_date, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed
    FROM jobs GROUP BY ALL
), middles AS (
    SELECT project, model_name, median(bytes_billed) AS median_bytes FROM daily GROUP BY ALL HAVING count(*) >= 7
), spreads AS (
    SELECT project, model_name, median_bytes, median(abs(bytes_billed - median_bytes)) AS mad_bytes
    FROM daily JOIN middles USING (project, model_name) GROUP BY ALL
)
SELECT * FROM daily JOIN spreads USING (project, model_name)
WHERE bytes_billed > median_bytes + 5 * mad_bytes AND bytes_billed > 2 * median_bytes
