"""Pricing usage, posting charges and keeping balances.

Usage rows are priced against the rate card with exact decimals, charges
are summed per run (or per user and day for the warehouse sandbox) and
rounded up to the cent once, and postings enter an append-only ledger keyed
by (user_id, workflow_id).  The rate card is a fixed, small dimension and is
broadcast; every other input is joined or aggregated by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipster.functions import money
from tipster.functions.timing import month_start, ntz, whole_days

USAGE_KEY = ["task_id", "user_id", "workflow_id", "job_id"]
LEDGER_KEY = ["user_id", "workflow_id"]
# Workflow types whose postings do not move the job-charge high-water mark.
NON_JOB_TYPES = ("bq-sandbox", "top-up", "prize")
# Mark used when no posting exists yet.
FIRST_MARK = dt.datetime(2000, 1, 1)
# Hours in a billed disk "month" (28 hours, as the rate card is applied).
MONTH_HOURS = 28
# Transaction types that move the credit balance; all others move the wallet.
CREDIT_TYPES = ("top-up", "cloud-cost")
# Accounts whose warehouse jobs are not billed to anyone.
STAFF_EMAILS = ("ops-admin@platform.example.net", "scheduler@svc.platform.example.net")
LEDGER_COLUMNS = ["user_id", "workflow_id", "workflow_type", "currency",
                  "external_transaction_id", "transaction_timestamp", "transaction_side",
                  "transaction_type", "amount"]


def _rid() -> Column:
    return F.col("resource_id").cast("int")


def _price_parts(unit: Column) -> tuple[Column, Column]:
    """(numerator quantity, integer denominator) of a job usage row."""
    rid = _rid()
    secs = F.col("uptime_seconds").cast("decimal(10,0)")
    vol = F.col("volume_gb")
    num = (F.when(rid.between(1, 100), secs)
           .when(rid.between(101, 200), secs)
           .when(rid.isin(201, 301, 302), vol))
    den = (F.when(rid.between(1, 100), F.lit(3600))
           .when(rid.between(101, 200) & (unit == "hour"), F.lit(3600))
           .when(rid.between(101, 200) & (unit == "month"), F.lit(3600 * MONTH_HOURS))
           .when(rid == 201, F.lit(1))
           .when(rid == 301, F.lit(1000))
           .when((rid == 302) & (F.col("uptime_seconds") != 0),
                 F.col("uptime_seconds").cast("long") * F.lit(3600 * MONTH_HOURS)))
    return num, den.cast("long")


def price_job_usage(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Quantity, cost and billable amount of every distinct usage row."""
    card = (rates.select("resource_id", "zone", "currency", "unit", "cost_per_unit", "bill_per_unit")
            .withColumn("priced", F.lit(True)))
    rows = usage.distinct().join(card, ["resource_id", "zone"], "left")
    num, den = _price_parts(F.col("unit"))
    den = F.when(F.col("priced"), den)
    return (rows.withColumn("_num", num).withColumn("_den", den)
            .select(*USAGE_KEY, "registry_timestamp", "resource_id", "zone", "currency",
                    money.exact_ratio(F.col("_num"), F.col("_den")).alias("quantity"),
                    money.exact_ratio(F.col("_num") * F.col("cost_per_unit"), F.col("_den"))
                    .alias("cost"),
                    money.exact_ratio(F.col("_num") * F.col("bill_per_unit"), F.col("_den"))
                    .alias("billable"),
                    F.coalesce("priced", F.lit(False)).alias("priced"),
                    "uptime_seconds", "volume_gb"))


def priced_columns(priced: DataFrame) -> DataFrame:
    return priced.select(*USAGE_KEY, "registry_timestamp", "resource_id", "zone", "currency",
                         "quantity", "cost", "billable", "priced")


def unpriced_rejects(priced: DataFrame) -> DataFrame:
    """Priced rows with no billable amount, with the reason."""
    rid = _rid()
    reason = (F.when(~F.col("priced"), "no_rate")
              .when((rid == 302) & (F.col("uptime_seconds") == 0), "zero_uptime")
              .when(rid.isin(201, 301, 302) & F.col("volume_gb").isNull(), "missing_volume")
              .otherwise("unknown_resource"))
    return (priced.where(F.col("billable").isNull())
            .select(*USAGE_KEY, "resource_id", "zone", reason.alias("reason")))


def sandbox_rejects(priced: DataFrame) -> DataFrame:
    """Priced sandbox rows that no user can be charged for, with the reason."""
    reason = F.when(F.col("user_id").isNull(), "unknown_user").when(F.col("currency").isNull(), "no_rate").otherwise("no_quantity")
    return (priced.where(F.col("user_id").isNull() | F.col("billable").isNull())
            .select("job_id", "user_email", "resource_id", "start_timestamp", reason.alias("reason")))


def _mark(ledger: DataFrame, condition: Column) -> Column:
    """Greatest posting time among rows meeting ``condition`` (a scalar subquery)."""
    return (ledger.where(condition)
            .agg(F.coalesce(F.max("transaction_timestamp"),
                            ntz(f"{FIRST_MARK:%Y-%m-%d %H:%M:%S}")).alias("mark"))
            .scalar())


def job_mark(ledger: DataFrame) -> Column:
    """High-water mark of job charges: the latest posting of any typed workflow
    other than sandbox, top-up and prize."""
    wt = F.col("workflow_type")
    return _mark(ledger, wt.isNotNull() & ~wt.isin(*NON_JOB_TYPES))


def sandbox_mark(ledger: DataFrame) -> Column:
    return _mark(ledger, F.col("workflow_type") == "bq-sandbox")


def unbilled_usage(usage: DataFrame, ledger: DataFrame) -> DataFrame:
    """Usage registered strictly after the job-charge mark, with the mark."""
    mark = job_mark(ledger)
    return (usage.withColumn("mark", mark)
            .where(F.col("registry_timestamp") > F.col("mark")))


def charges_by_run(priced: DataFrame) -> DataFrame:
    """One charge per user, workflow, currency and registry time."""
    return (priced.where(F.col("billable").isNotNull())
            .groupBy("user_id", "workflow_id", "currency",
                     F.col("registry_timestamp").alias("transaction_timestamp"))
            .agg(money.round9(F.sum("cost")).alias("cost"),
                 money.round9(F.sum("billable")).alias("billable"))
            .withColumn("amount", money.ceil_cents(F.col("billable"))))


def job_charges(usage: DataFrame, ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Charges of priced usage registered after the job-charge mark."""
    fresh = unbilled_usage(usage, ledger).drop("mark")
    return charges_by_run(price_job_usage(fresh, rates))


def sandbox_usage(jobs: DataFrame, staff: tuple[str, ...] = STAFF_EMAILS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Compute and storage usage rows of finished non-staff warehouse jobs.

    ``keep`` names job columns carried onto both kinds of row (for example an
    event-time column of a stream).
    """
    done = jobs.where((F.col("state") == "DONE") & ~F.col("user_email").isin(*staff))
    compute = done.select(
        "job_id", "user_email", "location", F.lit(301).cast("smallint").alias("resource_id"),
        F.col("created").alias("start_timestamp"), F.col("ended").alias("end_timestamp"),
        F.when((F.col("job_type") == "copy") | F.col("bytes_billed").isNull(), F.lit(0))
        .otherwise(F.col("bytes_billed")).cast("long").alias("total_bytes"),
        F.to_date("created").alias("day"), *keep)
    dest = F.col("destination")
    temporary = (F.length(dest["table_id"]) == 44) & dest["table_id"].startswith("anon")
    storage = (done.where(dest.isNotNull() & dest["created"].isNotNull()
                          & ~F.coalesce(temporary, F.lit(False)))
               .select("job_id", "user_email", dest["location"].alias("location"),
                       F.lit(302).cast("smallint").alias("resource_id"),
                       dest["created"].alias("start_timestamp"),
                       dest["expires"].alias("end_timestamp"),
                       dest["num_bytes"].alias("total_bytes"),
                       F.to_date("created").alias("day"), *keep))
    return compute.unionByName(storage)


def attribute_users(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the user registered under each row's exact e-mail at or before its
    start: the latest such registration, deleted or not."""
    key = ["job_id", "user_email", "resource_id"]
    regs = registry.select("user_email", F.col("user_id").alias("_uid"), "created_on")
    best = (rows.select(*key, "start_timestamp").join(regs, "user_email")
            .where(F.col("created_on") <= F.col("start_timestamp"))
            .groupBy(*key)
            .agg(F.max_by("_uid", F.struct("created_on", "_uid")).alias("user_id")))
    return rows.join(best, key, "left")


def price_sandbox_usage(rows: DataFrame, rates: DataFrame, registry: DataFrame) -> DataFrame:
    """Price sandbox rows: bytes per terabyte, stored bytes per whole day."""
    card = rates.select("resource_id", "currency", "cost_per_unit", "bill_per_unit")
    rid = _rid()
    bytes_ = F.col("total_bytes").cast("decimal(20,0)")
    days = whole_days(F.col("start_timestamp"), F.col("end_timestamp")).cast("decimal(20,0)")
    num = F.when(rid == 301, bytes_).when(rid == 302, bytes_ * days)
    den = F.when(rid == 301, F.lit(10 ** 12)).when(rid == 302, F.lit(30 * 10 ** 9)).cast("long")
    priced = (attribute_users(rows, registry).join(card, "resource_id", "left")
              .withColumn("_num", num).withColumn("_den", den))
    return priced.select(
        "job_id", "user_email", "resource_id", "user_id", "currency", "start_timestamp",
        money.exact_ratio(F.col("_num"), F.col("_den")).alias("quantity"),
        money.exact_ratio(F.col("_num") * F.col("cost_per_unit"), F.col("_den")).alias("cost"),
        money.exact_ratio(F.col("_num") * F.col("bill_per_unit"), F.col("_den")).alias("billable"))


def daily_sandbox_charges(priced: DataFrame, day: Column | None = None) -> DataFrame:
    """One charge per user, calendar day and currency."""
    day = F.to_date("start_timestamp") if day is None else day
    return (priced.where(F.col("user_id").isNotNull() & F.col("billable").isNotNull())
            .withColumn("_day", day)
            .groupBy("user_id", "_day", "currency")
            .agg(F.max("start_timestamp").alias("transaction_timestamp"),
                 money.round9(F.sum("billable")).alias("billable"))
            .select("user_id",
                    F.concat(F.lit("bq_sandbox-"), F.date_format("_day", "yyyy-MM-dd"))
                    .alias("workflow_id"),
                    "currency", "transaction_timestamp", "billable",
                    money.ceil_cents(F.col("billable")).alias("amount")))


def sandbox_daily_charges(jobs: DataFrame, rates: DataFrame, registry: DataFrame,
                          ledger: DataFrame) -> DataFrame:
    """Sandbox charges of usage started after the sandbox mark."""
    priced = price_sandbox_usage(sandbox_usage(jobs), rates, registry)
    fresh = priced.where(F.col("start_timestamp") > sandbox_mark(ledger))
    return daily_sandbox_charges(fresh)


def as_postings(charges: DataFrame, workflow_type: str) -> DataFrame:
    """Debit ledger rows of type cloud-cost for a set of charges."""
    return charges.select(
        "user_id", "workflow_id", F.lit(workflow_type).alias("workflow_type"), "currency",
        F.lit(None).cast("string").alias("external_transaction_id"),
        "transaction_timestamp", F.lit(False).alias("transaction_side"),
        F.lit("cloud-cost").alias("transaction_type"), "amount")


def new_postings(candidates: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidate postings into (postable, conflicts).

    A candidate whose key is already in the ledger is skipped; candidates
    sharing a key among themselves are all held back as conflicts.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*LEDGER_KEY))
    fresh = candidates.join(ledger.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    counted = fresh.withColumn("_n", n)
    return (counted.where("_n = 1").drop("_n"), counted.where("_n > 1").drop("_n"))


def balances(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Credit and wallet balance of every registered user."""
    signed = F.when(F.col("transaction_side"), F.col("amount")).otherwise(-F.col("amount"))
    credit = F.col("transaction_type").isin(*CREDIT_TYPES)
    sums = (ledger.groupBy("user_id")
            .agg(F.sum(F.when(credit, signed).otherwise(F.lit(0))).alias("credits"),
                 F.sum(F.when(~credit | F.col("transaction_type").isNull(), signed)
                       .otherwise(F.lit(0))).alias("wallet")))
    return (registry.select("user_id").join(sums, "user_id", "left")
            .select("user_id",
                    F.coalesce("credits", F.lit(0)).cast("decimal(38,2)").alias("credits"),
                    F.coalesce("wallet", F.lit(0)).cast("decimal(38,2)").alias("wallet")))


def overdrawn(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Live users with a negative credit balance and their latest top-up."""
    top_ups = (ledger.where(F.col("transaction_type") == "top-up").groupBy("user_id")
               .agg(F.max("transaction_timestamp").alias("last_top_up")))
    live = registry.where(F.col("deleted_on").isNull()).select("user_id", "user_email")
    return (balances(registry, ledger).where(F.col("credits") < 0)
            .join(live, "user_id").join(top_ups, "user_id", "left")
            .select("user_id", "user_email", "credits", "wallet", "last_top_up"))


def monthly_statement(ledger: DataFrame) -> DataFrame:
    """Credits, debits and net per user, month and type, with month-end balance."""
    month = month_start(F.col("transaction_timestamp"))
    side = F.col("transaction_side")
    per_type = (ledger.withColumn("month", month)
                .groupBy("user_id", "month", "transaction_type")
                .agg(F.sum(F.when(side, F.col("amount")).otherwise(F.lit(0)))
                     .cast("decimal(38,2)").alias("credits"),
                     F.sum(F.when(~side, F.col("amount")).otherwise(F.lit(0)))
                     .cast("decimal(38,2)").alias("debits"))
                .withColumn("net", (F.col("credits") - F.col("debits")).cast("decimal(38,2)")))
    running = Window.partitionBy("user_id").orderBy("month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = (per_type.groupBy("user_id", "month").agg(F.sum("net").alias("_m"))
               .withColumn("closing", F.sum("_m").over(running).cast("decimal(38,2)"))
               .drop("_m"))
    return per_type.join(closing, ["user_id", "month"])


def ledger_key_audit(ledger: DataFrame) -> DataFrame:
    """Ledger keys that break a constraint, with the rules broken."""
    required = ["currency", "transaction_timestamp", "transaction_side", "transaction_type",
                "amount"]
    any_null = F.greatest(*[F.col(c).isNull() for c in required])
    audit = (ledger.groupBy(*LEDGER_KEY)
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.max(any_null).alias("_missing"),
                  F.max(F.col("amount") < 0).alias("_negative")))
    problems = F.filter(F.array(
        F.when(F.col("n_rows") > 1, F.lit("duplicate_key")),
        F.when(F.col("_missing"), F.lit("missing_field")),
        F.when(F.coalesce(F.col("_negative"), F.lit(False)), F.lit("negative_amount"))),
        lambda x: x.isNotNull())
    return (audit.withColumn("problems", problems).where(F.size("problems") > 0)
            .select(*LEDGER_KEY, "n_rows", "problems"))


def usage_replay_audit(usage: DataFrame) -> DataFrame:
    """Usage keys stored more than once: exact replays or conflicting rows."""
    whole = usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy(*USAGE_KEY)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .withColumn("kind", F.when(F.col("n_distinct") == 1, "replay").otherwise("conflict")))


def resource_family(rid: Column) -> Column:
    return (F.when(rid.between(1, 100), "vm").when(rid.between(101, 200), "disk")
            .when(rid == 201, "transfer").when(rid.isin(301, 302), "warehouse"))


def monthly_cost(priced: DataFrame) -> DataFrame:
    """Cost and billable amount per user, calendar month and resource family."""
    return (priced.where(F.col("billable").isNotNull())
            .withColumn("month", month_start(F.col("registry_timestamp")))
            .withColumn("family", resource_family(_rid()))
            .groupBy("user_id", "month", "family")
            .agg(F.countDistinct("workflow_id").alias("n_runs"),
                 F.sum("cost").cast("decimal(38,9)").alias("cost"),
                 F.sum("billable").cast("decimal(38,9)").alias("billable")))


def top_up_postings(payments: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postable, conflicting) ledger credits for confirmed payments, keyed by the payment time.

    Repeated payment rows are one payment.  Payments whose own id a top-up in
    the ledger carries have been posted before and are left out.  Of the others,
    those whose key another posting holds or another payment shares conflict, so
    every payment is posted, posted before or listed.
    """
    posted = ledger.where(F.col("transaction_type") == "top-up").select("external_transaction_id")
    fresh = payments.distinct().join(posted, "external_transaction_id", "left_anti")
    credits = fresh.select(
        "user_id",
        F.concat(F.lit("topup-"), F.col("paid_at").cast("string")).alias("workflow_id"),
        F.lit("top-up").alias("workflow_type"), "currency", "external_transaction_id",
        F.col("paid_at").alias("transaction_timestamp"), F.lit(True).alias("transaction_side"),
        F.lit("top-up").alias("transaction_type"),
        F.col("amount").cast(money.CENTS).alias("amount"))
    postable, shared = new_postings(credits, ledger)
    return postable, shared.unionByName(credits.join(ledger.select(*LEDGER_KEY), LEDGER_KEY, "left_semi"))


def reconcile_charges(usage: DataFrame, rates: DataFrame, ledger: DataFrame) -> DataFrame:
    """What every run's usage should have cost next to what the ledger charged for it.

    One row per user, run and currency found on either side; a charge posted as
    a credit counts as negative.
    """
    key = [*LEDGER_KEY, "currency"]
    expected = (charges_by_run(price_job_usage(usage, rates)).groupBy(*key)
                .agg(F.sum("amount").cast("decimal(38,2)").alias("expected")))
    signed = F.when(F.col("transaction_side"), -F.col("amount")).otherwise(F.col("amount"))
    charged = (ledger.where(F.col("workflow_type") == "user-job").distinct()
               .groupBy(*key).agg(F.sum(signed).cast("decimal(38,2)").alias("charged")))
    side = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,2)"))
    return (expected.join(charged, key, "full")
            .select(*key, "expected", "charged",
                    (side("charged") - side("expected")).cast("decimal(38,2)").alias("difference"),
                    F.when(F.col("charged").isNull(), "unbilled")
                    .when(F.col("expected").isNull(), "unexplained")
                    .when(F.col("charged") == F.col("expected"), "match")
                    .otherwise("differs").alias("status")))


def cost_of_files(files: DataFrame, runs: DataFrame, usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Runs, priced usage and unpriced usage rows behind each live file.

    ``files`` has one row per challenge, round_date and user_id.
    """
    key = ["challenge", "round_date", "user_id"]
    made = files.select(*key).join(runs.select(*key, "workflow_id").distinct(), key)
    priced = (price_job_usage(usage, rates).groupBy(*LEDGER_KEY)
              .agg(F.sum("cost").alias("cost"), F.sum("billable").alias("billable"),
                   F.count_if(F.col("billable").isNull()).alias("n_unpriced")))
    sums = (made.join(priced, LEDGER_KEY, "left").groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 *[F.sum(c).alias(c) for c in ("n_unpriced", "cost", "billable")]))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return (files.select(*key).join(sums, key, "left")
            .select(*key, zero("n_runs", "long"), zero("n_unpriced", "long"),
                    zero("cost", "decimal(38,9)"), zero("billable", "decimal(38,9)")))


SANDBOX_KEY = ["job_id", "user_email", "resource_id"]


def sandbox_usage_of_day(jobs: DataFrame, day, staff: tuple[str, ...] = STAFF_EMAILS) -> DataFrame:
    """Sandbox usage rows of the jobs created on one (closed) calendar day."""
    return sandbox_usage(jobs, staff).where(F.col("day") == F.lit(day).cast("date"))
