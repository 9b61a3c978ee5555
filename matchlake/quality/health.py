"""Health metrics for job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.cells import iso_timestamp, parse_unsigned_long
from matchlake.lake import Lake
from matchlake.sources.run_log import FAILED, PARTIAL_FAILURE, SUCCESS


def summarize_run_health(job_runs: DataFrame, failed_scrapes: DataFrame) -> DataFrame:
    """Return each job's status counts, latest status, records processed and retry backlog."""
    status, ran_at = F.col("status"), F.col("ran_at")
    succeeded = status == SUCCESS
    latest_first_key = F.struct(-F.unix_micros(ran_at), status)
    record_count = F.when(succeeded, parse_unsigned_long(F.col("records_processed")))
    run_stats = (
        job_runs.distinct()
        .withColumn("ran_at", iso_timestamp(F.col("run_timestamp")))
        .dropna(subset="ran_at")
        .groupBy("job_name")
        .agg(
            F.count_if(succeeded).alias("successes"),
            F.count_if(status == FAILED).alias("failures"),
            F.count_if(status == PARTIAL_FAILURE).alias("partial_failures"),
            F.max(ran_at).alias("last_run_at"),
            F.min(latest_first_key)["status"].alias("last_status"),
            F.max(F.when(succeeded, ran_at)).alias("last_success_at"),
            F.try_sum(record_count).alias("records_processed"),
        )
    )
    pending_id = F.when(F.col("retried") == "false", F.col("identifier"))
    backlog = failed_scrapes.groupBy("job_name").agg(
        F.count_distinct(pending_id).alias("open_items")
    )
    return run_stats.join(backlog, "job_name", "full").fillna(0)


def read_run_history(lake: Lake) -> DataFrame:
    """Return the union of the source ``job_runs`` table and the warehouse run log."""
    return lake.read("job_runs", missing_ok=True).union(lake.log.read())


def job_health(lake: Lake) -> DataFrame:
    return summarize_run_health(
        read_run_history(lake), lake.read("failed_scrapes", missing_ok=True)
    )


def job_run_health(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each job's health from the source and warehouse run logs and ``failed_scrapes``."""
    return job_health(Lake(spark, data_dir, **options))
