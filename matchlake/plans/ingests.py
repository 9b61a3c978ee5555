"""Orchestrate the ingest jobs with a shared run log, and retry failed jobs."""

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.cells import iso_timestamp, parse_unsigned_long
from matchlake.ingest.games import PLAYER_TARGET, TEAM_TARGET, append_pending
from matchlake.ingest.listings import add_tournaments, replace_players, replace_teams
from matchlake.ingest.matches import add_matches
from matchlake.ingest.roles import replace_roles
from matchlake.lake import Lake
from matchlake.operators.parallel import run_concurrently
from matchlake.quality.health import read_run_history, job_health
from matchlake.sources.run_log import FAILED
from matchlake.streaming.alerts import refresh_alerts

logger = logging.getLogger(__name__)

SKIPPED = "SKIPPED"


def _ingest_games(lake: Lake) -> None:
    with lake.log.run(TEAM_TARGET.job_name) as run:
        (_, run.records), _ = append_pending(lake, [TEAM_TARGET, PLAYER_TARGET])


# Keys match the names the jobs log under. Each job reads the previous job's output in its chain.
_JOB_CHAINS: tuple[dict[str, Callable[[Lake], object]], ...] = (
    {
        "scrape_tournaments": add_tournaments,
        "scrape_matches": add_matches,
        "scrape_games": _ingest_games,
    },
    {"scrape_players": replace_players},
    {"scrape_teams": replace_teams},
    {"scrape_load_champ_roles": replace_roles},
)
JOB_NAMES = [name for chain in _JOB_CHAINS for name in chain]


def _run_chain(lake: Lake, chain: dict[str, Callable], wanted: Collection[str]) -> None:
    """Run the chain from its first job that is in ``wanted``, stopping at the first failure."""
    started = False
    for name, job in chain.items():
        if started := started or name in wanted:
            try:
                job(lake)
            except Exception as error:
                logger.warning(
                    "%s failed, and what depends on it is skipped: %s", name, error
                )
                return


def _get_run_start_time(lake: Lake) -> str:
    """Return a timestamp separating this run's log entries from earlier ones despite clock skew."""
    failed_scrapes = lake.read("failed_scrapes", missing_ok=True)
    timestamps = (
        read_run_history(lake)
        .select("run_timestamp")
        .union(failed_scrapes.select("failed_at"))
    )
    micros = timestamps.agg(
        F.max(F.unix_micros(iso_timestamp(F.col("run_timestamp"))))
    ).first()[0]
    lake.log.latest = datetime.fromtimestamp(0, timezone.utc) + timedelta(
        microseconds=micros or 0
    )
    return lake.log.now()


def failed_jobs(lake: Lake) -> list[str]:
    """Return the names of ingest jobs whose latest run log entry is a failure."""
    is_failed = F.col("job_name").isin(JOB_NAMES) & (F.col("last_status") == FAILED)
    return [
        name
        for (name,) in job_health(lake).where(is_failed).select("job_name").collect()
    ]


def run_ingests(lake: Lake, wanted: Collection[str]) -> DataFrame:
    """Run the requested ingests and their downstream jobs, refresh alerts, and report on all six.

    A failed job is logged and blocks only its downstream jobs. The report, also written to
    ``reports/ingest_run``, contains each job's ``status`` and ``row_count`` for this run,
    ``failures`` and ``open_items`` from the health report, ``outages`` and an ``alert_open`` flag.
    """
    started_at = _get_run_start_time(lake)
    run_concurrently(
        lake.spark, *(partial(_run_chain, lake, chain, wanted) for chain in _JOB_CHAINS)
    )

    log_entries = lake.log.read().where(F.col("run_timestamp") > started_at)
    alerts = (
        refresh_alerts(lake)
        .groupBy("job_name")
        .agg(F.count("*").alias("outages"), F.count("recovered_at").alias("recoveries"))
    )
    report = (
        lake.spark.range(1)
        .select(F.explode(F.lit(JOB_NAMES)).alias("job_name"))
        .join(log_entries, "job_name", "left")
        .join(
            job_health(lake).select("job_name", "failures", "open_items"),
            "job_name",
            "left",
        )
        .join(alerts, "job_name", "left")
        .fillna(0)
        .select(
            "job_name",
            F.coalesce("status", F.lit(SKIPPED)).alias("status"),
            parse_unsigned_long(F.col("records_processed")).alias("row_count"),
            "failures",
            "open_items",
            "outages",
            (F.col("outages") > F.col("recoveries")).alias("alert_open"),
        )
    )
    table = lake.table("reports", "ingest_run")
    table.replace(report)
    return table.read()


def run_all_ingests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run all six ingest jobs in dependency order, and report their status, health and alerts."""
    return run_ingests(Lake(spark, data_dir, **options), JOB_NAMES)


def retry_failed_ingests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rerun ingests whose last run failed and their downstream jobs, closing alerts on success."""
    lake = Lake(spark, data_dir, **options)
    return run_ingests(lake, failed_jobs(lake))
