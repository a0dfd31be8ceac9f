"""Acceptance rules of prediction files, on made-up files."""

import re

from pyspark.sql import functions as F

from tests.helpers import d, lines_of, table
from tipster.plans import scoring as scoring_jobs
from tipster.sources import files as file_sources
from tipster.sources import submissions
from tipster.sources.submissions import judge_files

B = "eq_test"
HEADER = "OBS_DATE,Ticker,pred"


def _judge(spark, rows, listing=None):
    return judge_files(table(spark, "submission_lines", rows), listing=listing)


def test_clean_file_is_accepted_with_types(spark):
    # Made-up prediction file with a quoted ticker, a trailing carriage
    # return, an exponent, a null marker and an undated line.
    rows = lines_of(B, "evaluation/u1/predictions.csv", [
        HEADER, '2023-03-31,"AAA.XL",0.25\r', "2023-03-31,BBB.XL,5e-1", "2023-04-07,AAA.XL,NaN",
        ",CCC.XL,0.4"])
    j = _judge(spark, rows)
    got = sorted(tuple(r) for r in j.accepted_rows().collect())
    assert got == [
        (B, "holdout", None, "u1", d(2023, 3, 31), "AAA.XL", 0.25),
        (B, "holdout", None, "u1", d(2023, 3, 31), "BBB.XL", 0.5),
        (B, "holdout", None, "u1", d(2023, 4, 7), "AAA.XL", None),
    ]


def test_rules_and_their_order(spark):
    # Made-up files, each breaking one rule.
    rows = (lines_of(B, "inference/2023-07-07/predictions/u1/a.csv", ["obs_date,ticker,pred", "2023-07-07,A,0.1"])
            + lines_of(B, "inference/2023-07-07/predictions/u2/a.csv", [HEADER, "2023-07-07,A"])
            + lines_of(B, "inference/2023-07-07/predictions/u3/a.csv", [HEADER, "07/07/2023,A,0.1"])
            + lines_of(B, "inference/2023-07-07/predictions/u4/a.csv", [HEADER, "2023-07-07,A,high"])
            + lines_of(B, "inference/2023-07-07/predictions/u5/a.csv", [HEADER, "2023-07-07,A,0.1", "2023-07-07,A,0.2"])
            + lines_of(B, "inference/2023-07-07/predictions/u6/a.csv", ["﻿" + HEADER, "2023-07-07,A,0.1"])
            + lines_of(B, "inference/2023-07-07/predictions/u7/a.csv", [HEADER, "2023-07-07,A,1.7"]))
    files = {r.user_id: r.reason for r in _judge(spark, rows).files.collect()}
    assert files == {"u1": "header", "u2": "shape", "u3": "date", "u4": "pred",
                     "u5": "duplicate_key", "u6": "header", "u7": None}


def test_greatest_path_of_a_folder_wins(spark):
    rows = (lines_of(B, "inference/2023-07-07/predictions/u1/predictions.csv", [HEADER, "2023-07-07,A,0.1"])
            + lines_of(B, "inference/2023-07-07/predictions/u1/predictions_v2.csv", [HEADER, "2023-07-07,A,0.9"]))
    j = _judge(spark, rows)
    assert [r.pred for r in j.accepted_rows().collect()] == [0.9]


def test_empty_listed_file_is_judged_empty(spark):
    rows = lines_of(B, "evaluation/u1/a.csv", [HEADER, "2023-03-31,A,0.1"])
    listing = table(spark, "objects", [
        {"bucket": B, "path": "evaluation/u1/a.csv", "size_bytes": 30},
        {"bucket": B, "path": "evaluation/u1/b.csv", "size_bytes": 0}])
    files = {r.path: (r.reason, r.chosen) for r in _judge(spark, rows, listing).files.collect()}
    assert files == {"evaluation/u1/a.csv": (None, False), "evaluation/u1/b.csv": ("empty", True)}


def test_typed_load_voids_a_file_with_one_bad_row(spark):
    # Made-up files: the second has one unparsable prediction.
    rows = (lines_of(B, "evaluation/u1/a.csv", ["anything", "2023-03-31,A,0.1", "2023-03-31,B,"])
            + lines_of(B, "evaluation/u2/a.csv", [HEADER, "2023-03-31,A,0.1", "2023-03-31,B,NA"]))
    out = file_sources.typed_prediction_rows(table(spark, "submission_lines", rows))
    got = sorted((r.path, r.line_no, r.pred) for r in out.collect())
    assert got == [("evaluation/u1/a.csv", 1, 0.1), ("evaluation/u1/a.csv", 2, None)]


def test_write_replaces_only_rewritten_partitions(spark, tmp_path):
    from tipster.sources.submissions import write_predictions_table
    schema = "challenge string, stage string, round_date date, user_id string, obs_date date, ticker string, pred double"
    first = spark.createDataFrame([(B, "live", d(2023, 7, 7), "u1", d(2023, 7, 7), "A", 0.1),
                                   (B, "live", d(2023, 7, 14), "u1", d(2023, 7, 14), "A", 0.2)], schema)
    again = spark.createDataFrame([(B, "live", d(2023, 7, 14), "u1", d(2023, 7, 14), "A", 0.3)], schema)
    path = str(tmp_path / "predictions")
    write_predictions_table(first, path)
    write_predictions_table(again, path)
    got = sorted((r.round_date, r.pred) for r in spark.read.parquet(path).collect())
    assert got == [(d(2023, 7, 7), 0.1), (d(2023, 7, 14), 0.3)]


def test_prefix_filter_reaches_the_scan(spark, sf001):
    from tipster.sources.tables import read_table
    j = judge_files(read_table(spark, sf001, "submission_lines"))
    plan = j.accepted_rows()._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,evaluation/)" in plan
    assert j.accepted_rows().where(F.col("pred").isNotNull()).count() > 0


def test_jobs_read_a_written_ingest_the_same(spark, sf001, tmp_path):
    from tipster.plans import common
    out = str(tmp_path / "ingested")
    common.write_ingest(spark, sf001, out)
    whole = common.Inputs(spark, sf001)
    rows = lambda df: sorted(map(str, df.collect()))
    judged = rows(whole.accepted)
    assert judged and rows(common.Inputs(spark, sf001, out).accepted) == judged
    for stage in ("holdout", "live"):
        # All files judged together, one stage's files alone, and the written tables.
        ways = whole, common.Inputs(spark, sf001), common.Inputs(spark, sf001, out)
        found = [rows(t.accepted_stage(stage)) for t in ways]
        assert found[0] and found[0] == found[1] == found[2]
        files = [rows(t.files_of_stage(stage).select("path", "user_id", "round_date")) for t in ways]
        assert files[0] and files[0] == files[1] == files[2]


def test_keys_are_added_up_by_more_tasks_for_more_lines(spark):
    lines = spark.range(1000).selectExpr("'eq' AS bucket", "'evaluation/u/a.csv' AS path", "id AS line_no",
                                         "if(id = 0, 'OBS_DATE,Ticker,pred', concat('2023-04-07,T', id, ',0.5')) AS line").checkpoint()
    assert (submissions.tasks_for(lines), submissions.tasks_for(lines, 100)) == (1, 11)
    keys = submissions.key_rows(lines, submissions.tasks_for(lines, 100))
    assert keys.rdd.getNumPartitions() == 11 and keys.count() == 1000
    assert keys.rdd.glom().map(len).max() < 200


def test_live_predictions_are_scored_by_as_many_tasks_as_they_need(spark, sf001, monkeypatch):
    monkeypatch.setattr(submissions, "tasks_for", lambda rows: 37)
    plan = scoring_jobs.live_round_log_loss(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(challenge#\d+, obs_date#\d+, ticker#\d+, 37\)", plan)
