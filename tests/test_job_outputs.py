"""What the jobs write beside their results, and that running them again adds nothing."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, lines_of, table
from tipster.plans import billing, rounds, scoring


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("job", [billing.collect_sandbox_usage, billing.collect_workflow_usage])
def test_usage_is_appended_once(spark, sf001, tmp_path, job):
    root = str(tmp_path / "usage")
    first = job(spark, sf001, root).collect()
    assert len(first) == spark.read.parquet(root).count() > 0
    assert sorted(map(str, job(spark, sf001, root).collect())) == sorted(map(str, first))
    assert len(list((tmp_path / "usage").glob("commit=*"))) == 1


def test_sandbox_days_are_collected_one_by_one(spark, sf001, tmp_path):
    every = billing.collect_sandbox_usage(spark, sf001, str(tmp_path / "all"))
    days = [r.day for r in every.select("day").distinct().orderBy("day").limit(2).collect()]
    for day in (*days, days[0]):
        rows = billing.collect_sandbox_usage(spark, sf001, str(tmp_path / "daily"), day)
    assert _same(rows, every.where(F.col("day").isin(days)))


def test_one_notice_per_run(spark, sf001, tmp_path):
    root = str(tmp_path / "notices")
    outcomes = billing.job_outcomes(spark, sf001, root)
    billing.job_outcomes(spark, sf001, root)
    notices = spark.read.parquet(root)
    assert notices.count() == notices.select("workflow_id").distinct().count() == outcomes.count() > 0


def test_certificates_and_issues_never_stand_side_by_side(spark, tmp_path):
    def run(pred):
        lines = lines_of("c", "evaluation/u/a.csv", ["OBS_DATE,Ticker,pred", f"2023-01-06,X,{pred}"])
        objects = [{"bucket": "c", "path": p, "size_bytes": 1} for p in ("artifacts/u/m.py", "evaluation/u/a.csv")]
        data = tmp_path / f"data-{pred}"
        table(spark, "submission_lines", lines).write.parquet(str(data / "submission_lines.parquet"))
        table(spark, "objects", objects).write.parquet(str(data / "objects.parquet"))
        certified = rounds.certify_submissions(spark, str(data), str(tmp_path / "quality")).first().certified
        found = [p for p in (tmp_path / "quality").glob("kind=*/challenge=c/user_id=u/*.txt")]
        assert len(found) == 1
        return certified, found[0].parts[-4], found[0].read_text().strip()

    certified, kind, body = run("NA")
    assert not certified and kind == "kind=issues" and json.loads(body) == {"process": [], "transform": ["not_null"]}
    assert run("0.5") == (True, "kind=certificate", "")


def test_participation_lists_the_next_round(spark, sf001, tmp_path):
    root = str(tmp_path / "active")
    users = rounds.round_participation(spark, sf001, root)
    rounds.round_participation(spark, sf001, root)
    listed = spark.read.parquet(root)
    assert _same(listed.select("challenge", "user_id"), users.where("active").select("challenge", "user_id"))
    latest = rounds.pending_submissions(spark, sf001).select("challenge", "round_date").distinct().collect()
    for row in latest:
        assert {(r.round_date - row.round_date).days for r in listed.where(F.col("challenge") == row.challenge).collect()} <= {7}


def test_house_bots_are_enrolled_again(spark, sf001, tmp_path):
    root = str(tmp_path / "markers")
    remaining = rounds.reset_round_flags(spark, sf001, root)
    rounds.reset_round_flags(spark, sf001, root)
    markers = spark.read.parquet(root)
    key = ["challenge", "bucket_id"]
    assert remaining.join(markers, key, "left_anti").count() == 0
    assert markers.count() == markers.select(*key).distinct().count()
    added = markers.join(remaining, key, "left_anti").join(
        spark.read.parquet(f"{sf001}/user_registry.parquet").select("user_id", "user_email"), "user_id")
    assert added.where(~F.col("user_email").endswith("@bots.platform.example.net")).count() == 0


def test_metric_documents_hold_the_returned_loss(spark, sf001, tmp_path):
    scores = scoring.evaluate_holdout_submissions(spark, sf001, str(tmp_path / "metrics"))
    documents = spark.read.text(str(tmp_path / "metrics" / "documents"))
    got = {(r.challenge, r.user_id): json.loads(r.value) for r in documents.collect()}
    assert got == {(r.challenge, r.user_id): {"log_loss": r.log_loss} for r in scores.collect()} and got


def test_a_round_without_accepted_files_becomes_empty(spark, tmp_path):
    root, header = str(tmp_path / "ingest"), "OBS_DATE,Ticker,pred"

    def run(name, files):
        lines = [r for path, body in files for r in lines_of("c d:e", path, [header, body])]
        table(spark, "submission_lines", lines).write.parquet(str(tmp_path / name / "submission_lines.parquet"))
        rows = scoring.ingest_submissions(spark, str(tmp_path / name), root)
        return sorted((r.stage, str(r.round_date), r.pred) for r in rows.collect())

    live = "inference/2023-01-{}/predictions/u/a.csv".format
    assert run("one", [("evaluation/u/a.csv", "2023-01-06,X,0.1"), (live("06"), "2023-01-06,X,0.2"),
                       (live("13"), "2023-01-13,X,0.3")]) == \
        [("holdout", "None", 0.1), ("live", "2023-01-06", 0.2), ("live", "2023-01-13", 0.3)]
    # The second run judges the holdout and one live round; neither has an accepted file any more.
    assert run("two", [("evaluation/u/a.csv", "2023-01-06,X,wrong"), (live("06"), "2023-01-06,X,wrong")]) == \
        [("live", "2023-01-13", 0.3)]
    reasons = spark.read.parquet(f"{root}/files").select("reason").distinct().collect()
    assert {r.reason for r in reasons} == {None, "pred"}
