"""Inputs that used to be lost or misread; all rows are made up for the tests."""

import base64

import pytest

from tests.helpers import d, table, ts
from tipster.operators import metering, participation, scoring
from tipster.streaming.events import decode_messages


def test_bytes_that_are_not_utf8_are_rejected(spark):
    encoded = [base64.b64encode(x).decode() for x in (b"{'event': 'sign_up', 'email': 'a', 'user': 'b'}", b"\xff\xfe{'event'")]
    messages = spark.createDataFrame([(str(n), x) for n, x in enumerate(encoded)], "message_id string, data string")
    assert {r.message_id: bool(r.ok) for r in decode_messages(messages).collect()} == {"0": True, "1": False}


def test_missing_targets_fail_even_a_count(spark):
    accepted = spark.createDataFrame([("c", "holdout", None, "u", d(2023, 4, 7), "A", 0.5)],
                                     "challenge string, stage string, round_date date, user_id string, obs_date date, "
                                     "ticker string, pred double")
    targets = table(spark, "targets", [{"obs_date": d(2023, 4, 7), "ticker": "A", "target_variable": 1, "challenge": "c"}])
    assert scoring.targets_in_range(accepted, targets).count() == 1
    with pytest.raises(Exception, match="no target row for predictions of c"):
        scoring.targets_in_range(accepted, targets.where("challenge = 'other'")).count()


def test_a_delivery_in_a_subfolder_counts(spark):
    paths = ["artifacts/u/m.bin", "artifacts/v/m.bin", "inference/2023-07-07/predictions/u/old/p.csv"]
    objects = table(spark, "objects", [{"bucket": "c", "path": p} for p in paths] + [
        {"bucket": b, "path": "c/active/active.txt"} for b in ("bu", "bv")])
    registry = table(spark, "user_registry", [{"user_id": "u", "bucket_id": "bu"}, {"user_id": "v", "bucket_id": "bv"}])
    assert [r.user_id for r in participation.pending_submissions(objects, registry).collect()] == ["v"]


def test_white_space_around_a_transfer_log(spark):
    runs = table(spark, "task_runs", [{"workflow_id": "w", "user_id": "u", "task_id": "sync-gcs-disk",
                                       "dag_id": "c", "try_number": 1, "state": "success", "start_ts": ts(2023, 5, 1),
                                       "end_ts": ts(2023, 5, 2), "duration": 5.0, "transfer_log": "done [2.0 GiB/2.0 GiB]\n"}])
    assert [r.volume_gb > 1 for r in metering.transfer_usage(runs).collect()] == [True]
