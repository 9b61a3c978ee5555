-- uses: timed_runs
SELECT
    job_name,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILED') AS failures,
    count(*) FILTER (status = 'PARTIAL_FAILURE') AS partial_failures,
    max(ran_at) AS last_run_at,
    first(status ORDER BY ran_at DESC, status) AS last_status,
    max(ran_at) FILTER (status = 'SUCCESS') AS last_success_at,
    coalesce(
        sum(TRY_CAST(regexp_extract(records_processed, '^[0-9]+$') AS BIGINT))
            FILTER (status = 'SUCCESS'),
        0
    )::BIGINT AS records_processed,
    (
        SELECT count(DISTINCT identifier)
        FROM failed_scrapes AS ledger
        WHERE ledger.job_name = jobs.job_name AND retried = 'false'
    ) AS open_items
FROM (SELECT job_name FROM timed_runs UNION SELECT job_name FROM failed_scrapes) AS jobs
LEFT JOIN timed_runs USING (job_name)
GROUP BY job_name
