"""Pricing, charges, postings and balances on hand-computed cases."""

from decimal import Decimal

from tests.helpers import table, ts
from tipster.operators import billing, metering
from tipster.plans import billing as jobs
from tipster.sources.tables import read_table

RATES = [
    {"resource_id": 3, "zone": "z1", "cost_per_unit": Decimal("0.21383"),
     "bill_per_unit": Decimal("0.42766"), "currency": "USD", "unit": "hour"},
    {"resource_id": 101, "zone": "z1", "cost_per_unit": Decimal("0.187"),
     "bill_per_unit": Decimal("0.374"), "currency": "USD", "unit": "month"},
    {"resource_id": 201, "zone": "all", "cost_per_unit": Decimal("0.01"),
     "bill_per_unit": Decimal("0.02"), "currency": "USD", "unit": "GB"},
    {"resource_id": 301, "zone": "EU", "cost_per_unit": Decimal("6"),
     "bill_per_unit": Decimal("12"), "currency": "USD", "unit": "TB"},
    {"resource_id": 302, "zone": "EU", "cost_per_unit": Decimal("0.022"),
     "bill_per_unit": Decimal("0.044"), "currency": "USD", "unit": "GB/month"},
]


def _usage(spark, rows):
    base = {"user_id": "u", "job_id": "#", "registry_timestamp": ts(2024, 1, 7)}
    return table(spark, "cloud_usage", [{**base, **r} for r in rows])


def _charges(spark, rows):
    priced = billing.price_job_usage(_usage(spark, rows), table(spark, "rate_card", RATES))
    return {r.workflow_id: r for r in billing.charges_by_run(priced).collect()}


def test_vm_hour_and_disk_month(spark):
    got = _charges(spark, [
        {"task_id": "vm", "workflow_id": "w1", "resource_id": 3, "zone": "z1", "uptime_seconds": 1800},
        {"task_id": "disk", "workflow_id": "w2", "resource_id": 101, "zone": "z1", "uptime_seconds": 100800}])
    assert got["w1"].billable == Decimal("0.213830000") and got["w1"].amount == Decimal("0.22")
    assert got["w2"].billable == Decimal("0.374000000") and got["w2"].amount == Decimal("0.38")


def test_exact_cent_is_not_rounded_up(spark):
    got = _charges(spark, [{"task_id": "sync", "workflow_id": "w", "resource_id": 201, "zone": "all",
                            "uptime_seconds": 5, "volume_gb": Decimal("3.5")}])
    assert got["w"].amount == Decimal("0.07")


def test_rejects_and_their_reasons(spark):
    usage = _usage(spark, [
        {"task_id": "a", "workflow_id": "w", "resource_id": 3, "zone": "mars", "uptime_seconds": 10},
        {"task_id": "b", "workflow_id": "w", "resource_id": 302, "zone": "EU", "uptime_seconds": 0,
         "volume_gb": Decimal("1")},
        {"task_id": "c", "workflow_id": "w", "resource_id": 301, "zone": "EU", "uptime_seconds": 3},
        {"task_id": "c", "workflow_id": "w", "resource_id": 301, "zone": "EU", "uptime_seconds": 3}])
    rejects = billing.unpriced_rejects(billing.price_job_usage(usage, table(spark, "rate_card", RATES)))
    assert sorted((r.task_id, r.reason) for r in rejects.collect()) == [
        ("a", "no_rate"), ("b", "zero_uptime"), ("c", "missing_volume")]


def test_storage_whole_days(spark):
    jobs = table(spark, "warehouse_jobs", [{
        "job_id": "j", "user_email": "a@x", "job_type": "query", "state": "DONE", "location": "EU",
        "created": ts(2023, 5, 1), "ended": ts(2023, 5, 1, 0, 1), "bytes_billed": 0,
        "destination": {"table_id": "t", "location": "EU", "created": ts(2023, 5, 1),
                        "expires": ts(2023, 5, 2, 23), "num_bytes": 30 * 10 ** 9}}])
    registry = table(spark, "user_registry", [{"user_id": "u", "user_email": "a@x",
                                               "created_on": ts(2022, 1, 1)}])
    priced = billing.price_sandbox_usage(billing.sandbox_usage(jobs), table(spark, "rate_card", RATES),
                                         registry)
    storage = [r for r in priced.collect() if r.resource_id == 302][0]
    assert storage.billable == Decimal("0.044000000") and storage.user_id == "u"


def test_latest_registration_at_or_before_the_job(spark):
    jobs = table(spark, "warehouse_jobs", [{
        "job_id": "j", "user_email": "a@x", "job_type": "query", "state": "DONE", "location": "EU",
        "created": ts(2023, 5, 1), "ended": ts(2023, 5, 1, 0, 1), "bytes_billed": 10 ** 12}])
    registry = table(spark, "user_registry", [
        {"user_id": "old", "user_email": "a@x", "created_on": ts(2022, 1, 1), "deleted_on": ts(2022, 6, 1)},
        {"user_id": "new", "user_email": "a@x", "created_on": ts(2023, 1, 1)},
        {"user_id": "later", "user_email": "a@x", "created_on": ts(2023, 6, 1)}])
    priced = billing.price_sandbox_usage(billing.sandbox_usage(jobs), table(spark, "rate_card", RATES),
                                         registry).collect()
    assert [(r.user_id, r.billable) for r in priced] == [("new", Decimal("12.000000000"))]


def test_balances_example(spark):
    registry = table(spark, "user_registry", [{"user_id": "u"}, {"user_id": "idle"}])
    ledger = table(spark, "ledger", [
        {"user_id": "u", "workflow_id": "t", "transaction_type": "top-up", "transaction_side": True,
         "amount": Decimal("10")},
        {"user_id": "u", "workflow_id": "c", "transaction_type": "cloud-cost", "transaction_side": False,
         "amount": Decimal("0.22")},
        {"user_id": "u", "workflow_id": "p", "transaction_type": "prize", "transaction_side": True,
         "amount": Decimal("16.67")},
        {"user_id": "ghost", "workflow_id": "p", "transaction_type": "prize", "transaction_side": True,
         "amount": Decimal("1")}])
    got = {r.user_id: (r.credits, r.wallet) for r in billing.balances(registry, ledger).collect()}
    assert got == {"u": (Decimal("9.78"), Decimal("16.67")), "idle": (Decimal("0.00"), Decimal("0.00"))}


def test_replayed_postings_post_nothing(spark):
    ledger = table(spark, "ledger", [{"user_id": "u", "workflow_id": "old", "amount": Decimal("1")}])
    candidates = table(spark, "ledger", [
        {"user_id": "u", "workflow_id": "old", "amount": Decimal("1")},
        {"user_id": "u", "workflow_id": "new", "amount": Decimal("2")},
        {"user_id": "u", "workflow_id": "twice", "amount": Decimal("3")},
        {"user_id": "u", "workflow_id": "twice", "amount": Decimal("4")}])
    posted, conflicts = billing.new_postings(candidates, ledger)
    assert [r.workflow_id for r in posted.collect()] == ["new"]
    assert sorted(r.amount for r in conflicts.collect()) == [Decimal("3"), Decimal("4")]
    again, _ = billing.new_postings(candidates, ledger.unionByName(posted))
    assert again.count() == 0


def test_high_water_mark_default_and_strictness(spark):
    usage = _usage(spark, [{"task_id": "a", "workflow_id": "w", "resource_id": 3, "zone": "z1",
                            "uptime_seconds": 1, "registry_timestamp": ts(2023, 1, 1)}])
    empty = table(spark, "ledger", [])
    assert billing.unbilled_usage(usage, empty).count() == 1
    at_mark = table(spark, "ledger", [{"user_id": "u", "workflow_id": "x", "workflow_type": "user-job",
                                       "transaction_timestamp": ts(2023, 1, 1)}])
    assert billing.unbilled_usage(usage, at_mark).count() == 0


def test_transfer_log_units(spark):
    runs = table(spark, "task_runs", [
        {"workflow_id": "w", "task_id": "sync-repo", "try_number": 1, "user_id": "u",
         "transfer_log": "Copying... [3 files][512.0 MiB/512.0 MiB]", "duration": 2.5},
        {"workflow_id": "w", "task_id": "sync-code", "try_number": 1, "user_id": "u",
         "transfer_log": "[1 files][2.0 TiB/2.0 TiB]", "duration": None},
        {"workflow_id": "w", "task_id": "x-gcs-disk", "try_number": 1, "user_id": "u"}])
    got = {r.task_id: (r.volume_gb, r.uptime_seconds) for r in metering.transfer_usage(runs).collect()}
    assert got == {"sync-repo": (Decimal("0.512000000"), 2), "sync-code": (Decimal("0E-9"), 0),
                   "x-gcs-disk": (Decimal("0E-9"), 0)}


def test_uptime_pairs_create_and_delete(spark):
    runs = table(spark, "task_runs", [
        {"workflow_id": "w", "task_id": "create-user-vm", "try_number": 1, "user_id": "u",
         "end_ts": ts(2024, 1, 6, 23, 0, 0), "machine_type": "std-4", "zone": "z1"},
        {"workflow_id": "w", "task_id": "delete-user-vm", "try_number": 1, "user_id": "u",
         "end_ts": ts(2024, 1, 6, 23, 0, 1, 200)},
        {"workflow_id": "w", "task_id": "create-eval-vm", "try_number": 1, "user_id": "u",
         "end_ts": ts(2024, 1, 6, 23), "machine_type": "huge", "zone": "z1"},
        {"workflow_id": "w", "task_id": "create-user-disk", "try_number": 1, "user_id": "u",
         "end_ts": ts(2024, 1, 6, 23), "disk_type": "ssd-disk", "disk_size": 10, "zone": "z1"},
        {"workflow_id": "w", "task_id": "create-user-disk", "try_number": 2, "user_id": "u",
         "end_ts": ts(2024, 1, 6, 22), "disk_type": "ssd-disk", "disk_size": 10, "zone": "z1"}])
    got = {r.task_id: (r.resource_id, r.zone, r.uptime_seconds)
           for r in metering.resource_uptime(runs).collect()}
    assert got == {"user-vm": (3, "z1", 2), "eval-vm": (1, "no zone", 0),
                   "user-disk": (101, "z1", 7200)}


def test_uptime_ignores_the_session_time_zone(spark):
    runs = table(spark, "task_runs", [
        {"workflow_id": "w", "task_id": "create-user-vm", "try_number": 1, "user_id": "u",
         "end_ts": ts(2023, 3, 12, 1, 0), "machine_type": "std-1", "zone": "z1"},
        {"workflow_id": "w", "task_id": "delete-user-vm", "try_number": 1, "user_id": "u",
         "end_ts": ts(2023, 3, 12, 4, 0)}])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = metering.resource_uptime(runs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.uptime_seconds for r in got] == [3 * 3600]


def test_top_ups_post_once_and_hold_back_shared_keys(spark, tmp_path):
    at = ts(2023, 12, 5, 9, 37, 22, 120000)
    payment = {"user_id": "u1", "paid_at": at, "currency": "USD", "amount": Decimal("5.00")}
    table(spark, "payments", [
        {**payment, "external_transaction_id": "a"}, {**payment, "external_transaction_id": "a"},
        {**payment, "user_id": "u2", "external_transaction_id": "b"},
        {**payment, "user_id": "u2", "external_transaction_id": "c"},
        {**payment, "user_id": "u3", "external_transaction_id": "d"},
        {**payment, "user_id": "u4", "external_transaction_id": "e"},
    ]).write.parquet(str(tmp_path / "payments.parquet"))
    table(spark, "ledger", [
        {"user_id": "u3", "workflow_id": "topup-1", "transaction_type": "top-up", "external_transaction_id": "d"},
        {"user_id": "u4", "workflow_id": "topup-2023-12-05 09:37:22.12", "transaction_type": "top-up", "external_transaction_id": "x"},
    ]).write.parquet(str(tmp_path / "ledger.parquet"))
    posted = jobs.top_up_postings(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.user_id, r.workflow_id) for r in posted] == [("u1", "topup-2023-12-05 09:37:22.12")]
    held = spark.read.parquet(str(tmp_path / "out" / "conflicts"))
    assert sorted(r.external_transaction_id for r in held.collect()) == ["b", "c", "e"]
    assert jobs.top_up_postings(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    assert spark.read.parquet(str(tmp_path / "out" / "ledger")).count() == 1


def test_billing_run_writes_once_and_leaves_nothing_out(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    posted = jobs.post_usage_charges(spark, sf001, root).collect()
    assert posted and jobs.post_usage_charges(spark, sf001, root).collect() == []
    assert spark.read.parquet(f"{root}/ledger").count() == len(posted)
    ledger = read_table(spark, sf001, "ledger").unionByName(spark.createDataFrame(posted, read_table(spark, sf001, "ledger").schema))
    wanted = billing.balances(read_table(spark, sf001, "user_registry"), ledger)
    assert sorted(spark.read.parquet(f"{root}/balances").collect()) == sorted(wanted.collect())
    rejects = spark.read.parquet(f"{root}/rejects/jobs")
    assert rejects.count() == jobs.unpriced_usage_rejects(spark, sf001).count() > 0
    assert spark.read.parquet(f"{root}/rejects/sandbox").where("reason is null").count() == 0
