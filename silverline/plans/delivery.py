"""Software delivery: the four DORA measures from fetched API records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.json import is_json_object, parse_event_time, parse_once

_OBJECT = ("id string, service string, status string, committed_at string, deployed_at string, "
           "opened_at string, restored_at string")


def _hours(start: str, end: str) -> Column:
    """Hours between two times given as text; null if one is missing or the end comes first."""
    micros = F.unix_micros(parse_event_time(F.col(end))) - F.unix_micros(parse_event_time(F.col(start)))
    return F.when(micros >= 0, micros / 3_600_000_000)


def delivery_metrics(records: DataFrame) -> DataFrame:
    """Per service: deployment frequency, lead time, change failure rate and recovery time.

    Each deployment and incident counts once, in the state fetched last; bodies without an
    id are left out, and objects without a service are a group of their own. Frequency is
    successful deployments a day, from the service's first to its last finished deployment.
    The failure rate is the share of finished deployments that failed. Lead time (commit to
    successful deployment) and recovery time (incident opened to restored) are approximate
    medians in hours. Measures without anything to measure are null.
    """
    found = records.where(is_json_object(F.col("body"))) \
        .select("resource", "fetched_at", "record_id", parse_once(F.col("body"), _OBJECT).alias("found"))
    latest = found.where("found.id is not null").groupBy("resource", "found.id").agg(
        F.max_by("found", F.struct("fetched_at", "record_id")).alias("found")).select("resource", "found.*")
    deployed = F.col("resource") == "deployments"
    success, failed = deployed & (F.col("status") == "success"), deployed & (F.col("status") == "failed")
    day = F.when(success | failed, F.unix_micros(parse_event_time(F.col("deployed_at"))) / 86_400_000_000)
    days = F.floor(F.max(day)) - F.floor(F.min(day)) + 1
    restored = F.when(F.col("resource") == "incidents", _hours("opened_at", "restored_at"))
    return latest.groupBy("service").agg(
        F.count_if(success).alias("deployments"),
        (F.count_if(success) / days).alias("deployments_per_day"),
        F.percentile_approx(F.when(success, _hours("committed_at", "deployed_at")), 0.5).alias("lead_time_hours"),
        F.try_divide(F.count_if(failed), F.count_if(success | failed)).alias("change_failure_rate"),
        F.percentile_approx(restored, 0.5).alias("recovery_hours"))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``delivery_metrics`` over a folder's ``api_records``."""
    return delivery_metrics(spark.read.parquet(f"{tables_dir}/api_records.parquet"))
