"""Stream the run log and maintain one alert per job outage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.cells import iso_timestamp
from matchlake.lake import Lake
from matchlake.operators.sequences import runs
from matchlake.sources.run_log import FAILED
from matchlake.sources.scratch import materialize
from matchlake.sources.stored_table import IdempotencyKey
from matchlake.streaming.runner import StreamJob


def parse_run_log(log_df: DataFrame) -> DataFrame:
    """Return ``job_name``, ``ran_at`` and ``failed`` for log rows with a valid timestamp."""
    return log_df.select(
        "job_name",
        iso_timestamp(F.col("run_timestamp")).alias("ran_at"),
        F.col("status").eqNullSafe(FAILED).alias("failed"),
    ).dropna()


def outages(job_runs: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed runs per job, with its recovery time.

    Rows with the same job and timestamp count as one run, which failed if any of them did.
    """
    distinct_runs = job_runs.groupBy("job_name", "ran_at").agg(
        F.bool_or("failed").alias("failed")
    )
    return (
        runs(distinct_runs, ["job_name"], ["ran_at"], "failed")
        .where("failed")
        .select(
            "job_name",
            F.col("first").alias("started_at"),
            F.col("last").alias("last_failed_at"),
            F.col("length").alias("failed_runs"),
            F.col("next_first").alias("recovered_at"),
        )
    )


def recompute_alerts(
    alerts: DataFrame, history: DataFrame, new_runs: DataFrame
) -> DataFrame:
    """Return the alerts updated for ``new_runs``, which ``history`` must already include.

    Alerts that closed before a job's earliest new run are unchanged. The rest are recomputed from
    the subsequent runs, so a late row can split or extend an outage without re-sorting the whole
    log.
    """
    earliest_new = new_runs.groupBy("job_name").agg(F.min("ran_at").alias("since"))
    affected = F.col("since") <= F.coalesce("recovered_at", "since")
    flagged = alerts.join(earliest_new, "job_name", "left").withColumn(
        "affected", affected.eqNullSafe(True)
    )
    replay_starts = materialize(
        earliest_new.union(flagged.where("affected").select("job_name", "started_at"))
        .groupBy("job_name")
        .agg(F.min("since").alias("since"))
    )
    # The global lower bound is pushed down to the Parquet scan to skip files from older batches.
    recent = history.where(
        F.col("ran_at") >= replay_starts.agg(F.min("since")).scalar()
    )
    replayed = recent.join(replay_starts, "job_name").where(
        F.col("ran_at") >= F.col("since")
    )
    return (
        flagged.where(~F.col("affected"))
        .select(*alerts.columns)
        .union(outages(replayed))
    )


def _update_alerts(lake: Lake, batch: DataFrame, stamp: IdempotencyKey) -> int:
    history = lake.table("live", "run_history")
    alerts = lake.table("live", "run_failure_alerts")
    new_runs = parse_run_log(batch)
    row_count = history.append(new_runs, stamp=stamp)
    if alerts.exists():
        alerts.replace(recompute_alerts(alerts.read(), history.read(), new_runs))
    else:
        alerts.replace(outages(history.read()))
    return row_count


def refresh_alerts(lake: Lake) -> DataFrame:
    """Update the stored alerts from the run log and return them."""
    job = StreamJob(lake, "stream_run_failure_alerts")
    job.run(job.read_run_log(), partial(_update_alerts, lake))
    return lake.table("live", "run_failure_alerts").read()


def stream_run_failure_alerts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Raise one alert per job outage, and close it when the job recovers."""
    return refresh_alerts(Lake(spark, data_dir, **options))
