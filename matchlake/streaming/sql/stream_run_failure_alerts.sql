-- uses: timed_runs
WITH runs AS (
    SELECT job_name, ran_at, bool_or(status = 'FAILED') AS failed FROM timed_runs GROUP BY ALL
),
followed AS (
    SELECT
        *,
        min(ran_at) FILTER (NOT failed) OVER (PARTITION BY job_name ORDER BY ran_at DESC)
            AS recovered_at
    FROM runs
)
SELECT
    job_name, min(ran_at) AS started_at, max(ran_at) AS last_failed_at, count(*) AS failed_runs,
    recovered_at
FROM followed
WHERE failed
GROUP BY job_name, recovered_at
