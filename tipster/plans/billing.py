"""Ready-made billing and metering jobs over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.operators import billing, metering
from tipster.plans.common import Inputs
from tipster.session import ensure_checkpoint_dir, work_dir
from tipster.sources.sinks import append_keyed, append_new, overwrite_table, read_committed, write_commit


def price_job_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct usage row priced against the rate card."""
    t = Inputs(spark, data_dir)
    return billing.priced_columns(billing.price_job_usage(t("cloud_usage"), t("rate_card")))


def unpriced_usage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows that cannot be billed, with the reason."""
    t = Inputs(spark, data_dir)
    return billing.unpriced_rejects(billing.price_job_usage(t("cloud_usage"), t("rate_card")))


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage registered after the ledger's job-charge high-water mark."""
    t = Inputs(spark, data_dir)
    return billing.unbilled_usage(t("cloud_usage"), t("ledger"))


def job_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One charge per run of unbilled priced usage, rounded up to the cent."""
    t = Inputs(spark, data_dir)
    return billing.job_charges(t("cloud_usage"), t("ledger"), t("rate_card"))


def collect_sandbox_usage(spark: SparkSession, data_dir: str, root: str | None = None,
                          day: date | None = None) -> DataFrame:
    """Sandbox usage rows of finished non-staff warehouse jobs, as appended to the table at ``root``.

    A daily run names the closed ``day`` that it collects; without one, all days are collected.
    A day collected before adds nothing.
    """
    jobs = Inputs(spark, data_dir)("warehouse_jobs")
    rows = billing.sandbox_usage_of_day(jobs, day) if day else billing.sandbox_usage(jobs)
    root = root or work_dir(spark, "sandbox-usage")
    append_keyed(spark, rows, root, billing.SANDBOX_KEY)
    return read_committed(spark, root, rows.schema)


def price_sandbox_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sandbox usage priced and attributed to the registered user."""
    t = Inputs(spark, data_dir)
    return billing.price_sandbox_usage(billing.sandbox_usage(t("warehouse_jobs")),
                                       t("rate_card"), t("user_registry"))


def sandbox_daily_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbilled sandbox usage charged per user and day."""
    t = Inputs(spark, data_dir)
    return billing.sandbox_daily_charges(t("warehouse_jobs"), t("rate_card"),
                                         t("user_registry"), t("ledger"))


def _ledger(t: Inputs, root: str) -> DataFrame:
    """The ledger with what earlier runs have appended below ``root``."""
    own = t("ledger")
    return own.unionByName(read_committed(t.spark, f"{root}/ledger", own.schema))


def _post(spark: SparkSession, root: str, postable: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Append postings to the ledger below ``root`` in one commit, and list the conflicts."""
    posted, conflicts = postable.checkpoint(), conflicts.checkpoint()
    overwrite_table(conflicts, f"{root}/conflicts")
    if not posted.isEmpty():
        write_commit(posted, f"{root}/ledger")
    return posted


def post_usage_charges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The billing run: debits for new job and sandbox charges, as posted.

    Below ``root`` (by default a new folder of this run) it appends them to ``ledger`` in one
    commit, lists charges that share a key in ``conflicts`` and usage that cannot be charged in
    ``rejects``, and then rebuilds ``balances``.  Running it again on its own ledger posts nothing.
    """
    ensure_checkpoint_dir(spark)
    t, root = Inputs(spark, data_dir), root or work_dir(spark, "billing")
    ledger, rates, registry = _ledger(t, root), t("rate_card"), t("user_registry")
    jobs = billing.job_charges(t("cloud_usage"), ledger, rates)
    days = billing.sandbox_daily_charges(t("warehouse_jobs"), rates, registry, ledger)
    charges = billing.as_postings(jobs, "user-job").unionByName(billing.as_postings(days, "bq-sandbox"))
    priced = billing.price_sandbox_usage(billing.sandbox_usage(t("warehouse_jobs")), rates, registry)
    overwrite_table(billing.unpriced_rejects(billing.price_job_usage(t("cloud_usage"), rates)), f"{root}/rejects/jobs")
    overwrite_table(billing.sandbox_rejects(priced), f"{root}/rejects/sandbox")
    posted = _post(spark, root, *billing.new_postings(charges, ledger))
    overwrite_table(billing.balances(registry, _ledger(t, root)), f"{root}/balances")
    return posted


def refresh_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and wallet balances of every registered user."""
    t = Inputs(spark, data_dir)
    return billing.balances(t("user_registry"), t("ledger"))


def overdrawn_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users with negative credits and their latest top-up."""
    t = Inputs(spark, data_dir)
    return billing.overdrawn(t("user_registry"), t("ledger"))


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credits, debits and closing balance per user and type."""
    return billing.monthly_statement(Inputs(spark, data_dir)("ledger"))


def ledger_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger keys that break the table's constraints."""
    return billing.ledger_key_audit(Inputs(spark, data_dir)("ledger"))


def usage_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage keys inserted more than once, replay or conflict."""
    return billing.usage_replay_audit(Inputs(spark, data_dir)("cloud_usage"))


def monthly_cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and billable amount per user, month and resource family."""
    t = Inputs(spark, data_dir)
    return billing.monthly_cost(billing.price_job_usage(t("cloud_usage"), t("rate_card")))


def resource_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM and disk uptime per training run."""
    return metering.resource_uptime(Inputs(spark, data_dir)("task_runs"))


def transfer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gigabytes copied by each run's sync tasks."""
    return metering.transfer_usage(Inputs(spark, data_dir)("task_runs"))


def query_job_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse jobs launched by each run's tasks."""
    t = Inputs(spark, data_dir)
    return metering.query_job_usage(t("task_runs"), t("warehouse_jobs"))


def collect_workflow_usage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every run's usage rows under one registry timestamp, as appended to the table at ``root``.

    All rows of a run arrive in one commit; runs collected before add nothing.
    """
    t = Inputs(spark, data_dir)
    rows = metering.workflow_usage(t("task_runs"), t("warehouse_jobs"))
    return append_new(spark, rows, root or work_dir(spark, "workflow-usage"), metering.USAGE_KEY)


def job_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Succeeded or failed per training run, capacity retries left out.

    Notices for the mailer are appended to the table at ``root``, one per run whatever happens later.
    """
    ensure_checkpoint_dir(spark)
    t = Inputs(spark, data_dir)
    outcomes = metering.job_outcomes(t("task_runs")).checkpoint()
    append_new(spark, metering.outcome_notices(outcomes, t("user_registry")), root or work_dir(spark, "notices"), ["workflow_id"])
    return outcomes


def top_up_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Credits for confirmed payments that the ledger does not hold yet.

    Appended in one commit to ``ledger`` below ``root``; payments held back because their
    key is taken are listed in ``conflicts`` there.
    """
    ensure_checkpoint_dir(spark)
    t, root = Inputs(spark, data_dir), root or work_dir(spark, "top-ups")
    return _post(spark, root, *billing.top_up_postings(t("payments"), _ledger(t, root)))


def reconcile_run_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run should have cost its user next to what the ledger charged."""
    t = Inputs(spark, data_dir)
    return billing.reconcile_charges(t("cloud_usage"), t("rate_card"), t("ledger"))
