"""Metering of training runs from the orchestrator and warehouse logs.

Each run's tasks become usage rows: VM and disk uptime from paired create
and delete tasks, transferred gigabytes from copy-tool logs, and warehouse
jobs launched by query and export tasks.  Every step is a per-run
aggregate or a join on job id, so runs are metered in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipster.functions import money
from tipster.functions.timing import ntz, seconds_up

# Moment the metering job runs; stands for every end time not yet known.
DEFAULT_AS_OF = dt.datetime(2024, 1, 7)
# VM machine types and their rate-card resource ids.
MACHINE_RESOURCES = {"micro-2": 1, "std-1": 2, "std-4": 3, "std-2": 4}
# The only disk with a rate: (disk type, size in GB) -> resource id.
DISK_RESOURCES = {("ssd-disk", 10): 101}
# Sync tasks whose copy logs report a transferred size.
SYNC_TASKS = ("sync-repo", "sync-code", "sync-logs", "sync-output")
# Size units of the copy tool's log, in gigabytes per unit divisor.
UNIT_DIVISORS = {"GiB": 1, "MiB": 1000, "KiB": 10 ** 6, "B": 10 ** 9}
TRANSFER_RESOURCE = 201
WAREHOUSE_RESOURCE = 301
USAGE_COLUMNS = ["workflow_id", "task_id", "user_id", "job_id", "resource_id", "zone",
                 "uptime_seconds", "volume_gb"]
USAGE_KEY = ["task_id", "user_id", "workflow_id", "job_id"]


def latest_tries(task_runs: DataFrame) -> DataFrame:
    """One row per (workflow_id, task_id): the attempt with the greatest try."""
    cols = [c for c in task_runs.columns]
    return (task_runs.groupBy("workflow_id", "task_id")
            .agg(F.max_by(F.struct(*cols), F.col("try_number")).alias("r"))
            .select("r.*"))


def _lookup(mapping: dict, key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr


def resource_uptime(task_runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Uptime of every VM and disk a run created, from create to delete."""
    pat = r"^(create|delete)-(.+)$"
    tasks = (latest_tries(task_runs).where(F.col("task_id").rlike(pat))
             .withColumn("kind", F.regexp_extract("task_id", pat, 1))
             .withColumn("name", F.regexp_extract("task_id", pat, 2)))
    create = F.col("kind") == "create"
    paired = (tasks.groupBy("workflow_id", "name")
              .agg(F.max(F.when(create, F.struct("end_ts", "zone", "machine_type", "disk_type",
                                                   "disk_size", "user_id"))).alias("c"),
                   F.max(F.when(~create, F.struct("end_ts"))).alias("d"))
              .where(F.col("c").isNotNull()))
    now = ntz(f"{as_of:%Y-%m-%d %H:%M:%S}")
    up = seconds_up(F.coalesce(F.col("c.end_ts"), now), F.coalesce(F.col("d.end_ts"), now))
    is_vm = F.col("name").endswith("-vm")
    vm_id = _lookup(MACHINE_RESOURCES, F.col("c.machine_type"))
    disk_id = None
    for (kind, size), rid in DISK_RESOURCES.items():
        cond = (F.col("c.disk_type") == kind) & (F.col("c.disk_size") == size)
        disk_id = F.when(cond, F.lit(rid)) if disk_id is None else disk_id.when(cond, F.lit(rid))
    known_vm = vm_id.isNotNull()
    return paired.select(
        "workflow_id", F.col("name").alias("task_id"), F.col("c.user_id").alias("user_id"),
        F.lit("#").alias("job_id"),
        F.when(is_vm, F.coalesce(vm_id, F.lit(1))).otherwise(disk_id)
        .cast("smallint").alias("resource_id"),
        F.when(is_vm & ~known_vm, F.lit("no zone")).otherwise(F.col("c.zone")).alias("zone"),
        F.when(is_vm & ~known_vm, F.lit(0)).otherwise(up).cast("int").alias("uptime_seconds"))


def transfer_usage(task_runs: DataFrame) -> DataFrame:
    """Gigabytes copied by each run's sync tasks."""
    tid = F.col("task_id")
    tasks = latest_tries(task_runs).where(tid.isin(*SYNC_TASKS) | tid.endswith("-gcs-disk"))
    tail = F.trim(F.substring_index(F.col("transfer_log"), "/", -1), F.lit(" \t\n\r\x0b\x0c"))
    parts = F.split(F.col("_body"), " ", -1)
    number = F.when(F.size(parts) == 2, parts[0]).try_cast("decimal(30,9)")
    unit = F.when(F.size(parts) == 2, parts[1])
    divisor = _lookup(UNIT_DIVISORS, unit)
    volume = F.coalesce(money.exact_ratio(number, divisor), F.lit(0)).cast("decimal(20,9)")
    return (tasks.withColumn("_tail", tail)
            .withColumn("_body", F.expr("substring(_tail, 1, length(_tail) - 1)"))
            .select("workflow_id", "task_id", "user_id", F.lit("#").alias("job_id"),
                    F.lit(TRANSFER_RESOURCE).cast("smallint").alias("resource_id"),
                    F.lit("all").alias("zone"),
                    F.coalesce(F.bround("duration", 0), F.lit(0)).cast("int")
                    .alias("uptime_seconds"),
                    volume.alias("volume_gb")))


def query_job_usage(task_runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """One usage row per warehouse job launched by a run's task."""
    tasks = (latest_tries(task_runs).where(F.col("job_ids").isNotNull())
             .select("workflow_id", "task_id", "user_id",
                     F.explode(F.array_distinct("job_ids")).alias("job_id")))
    j = jobs.select("job_id", "location", "created", "ended", "bytes_billed", "table_bytes")
    size = F.when(F.col("task_id").startswith("bq-execution"), F.col("bytes_billed")) \
        .otherwise(F.col("table_bytes"))
    return (tasks.join(j, "job_id")
            .select("workflow_id", "task_id", "user_id", "job_id",
                    F.lit(WAREHOUSE_RESOURCE).cast("smallint").alias("resource_id"),
                    F.col("location").alias("zone"),
                    seconds_up(F.col("created"), F.col("ended")).cast("int")
                    .alias("uptime_seconds"),
                    money.exact_ratio(size.cast("decimal(20,0)"), 10 ** 9)
                    .cast("decimal(20,9)").alias("volume_gb")))


def workflow_usage(task_runs: DataFrame, jobs: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All usage rows of every run under one registry timestamp, unique by key."""
    uptime = resource_uptime(task_runs, as_of).withColumn(
        "volume_gb", F.lit(None).cast("decimal(20,9)"))
    parts = (uptime.select(*USAGE_COLUMNS)
             .unionByName(transfer_usage(task_runs).select(*USAGE_COLUMNS))
             .unionByName(query_job_usage(task_runs, jobs).select(*USAGE_COLUMNS)))
    return (parts.dropDuplicates(USAGE_KEY)
            .select("task_id", "user_id", "workflow_id", "job_id",
                    ntz(f"{as_of:%Y-%m-%d %H:%M:%S}").alias("registry_timestamp"),
                    "resource_id", "zone", "uptime_seconds", "volume_gb"))


def job_outcomes(task_runs: DataFrame) -> DataFrame:
    """Succeeded or failed per run; runs that hit a capacity error give none."""
    retried = (task_runs.groupBy("workflow_id")
               .agg(F.bool_or("capacity_error").alias("_cap")).where("_cap"))
    failed = F.col("state").isin("failed", "upstream_failed")
    return (latest_tries(task_runs)
            .join(retried, "workflow_id", "left_anti")
            .groupBy("workflow_id")
            .agg(F.first("user_id").alias("user_id"), F.first("dag_id").alias("dag_id"),
                 F.count_if(failed).alias("n_failed"))
            .select("workflow_id", "user_id", "dag_id",
                    F.when(F.col("n_failed") > 0, "failed").otherwise("succeeded")
                    .alias("outcome"), "n_failed"))


def outcome_notices(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """One notice per run for the mailer: the run's outcome and the e-mail of
    the user who launched it (null when the user is not registered)."""
    return (outcomes.join(registry.select("user_id", "user_email"), "user_id", "left")
            .select("workflow_id", "user_id", "user_email", "dag_id", "outcome", "n_failed"))
