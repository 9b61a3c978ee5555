-- The distinct rows of the run log that have a valid time.
SELECT DISTINCT
    *,
    TRY_CAST(
        regexp_extract(run_timestamp, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?$')
            || 'Z' AS TIMESTAMPTZ
    ) AS ran_at
FROM job_runs
WHERE ran_at IS NOT NULL
