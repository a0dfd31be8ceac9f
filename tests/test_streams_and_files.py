"""Streams against their batch forms, exports round trip, message decoding
and certification."""

import base64

from tests.helpers import lines_of, table
from tipster.operators import validation
from tipster.plans.common import Inputs
from tipster.sources import files


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_certification_checks(spark):
    B = "eq"
    objects = table(spark, "objects", [
        {"bucket": B, "path": "artifacts/good/model.pkl"}, {"bucket": B, "path": "evaluation/good/p.csv"},
        {"bucket": B, "path": "artifacts/bad/model.tar.gz"}, {"bucket": B, "path": "evaluation/bad/p.csv"},
        {"bucket": B, "path": "evaluation/bad/q.csv"}])
    # Made-up files: "bad" has a spaced header and a missing value, and its
    # second listed file has no lines at all.
    lines = table(spark, "submission_lines",
                  lines_of(B, "evaluation/good/p.csv", ["OBS_DATE,Ticker,pred", "2023-01-06,A,0.1"])
                  + lines_of(B, "evaluation/bad/p.csv", ["OBS_DATE, Ticker, pred", "2023-01-06,A,N/A"]))
    got = {r.user_id: (r.certified, r.failed) for r in validation.certify(objects, lines).collect()}
    assert got["good"] == (True, [])
    assert got["bad"] == (False, ["column_count", "column_names", "model_count", "not_null",
                                  "prediction_count"])


def test_imported_files_give_back_every_line(spark, tmp_path, monkeypatch):
    from tipster.sources.files import import_lines
    mark = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = {  # made up for the test
        "one/evaluation/u 1/a+b%20.csv": f"{mark}OBS_DATE,Ticker,pred\n2023-01-06,\"A\",0.5\r\n\n  x\n",
        "one/évaluation/u2/no-end.csv": f"{mark}a\nb", "two/a/empty.csv": "", "two/a/blank.csv": "\n\n",
        "two/long.csv": "".join(f"line {n} {'é' * (n % 50)}\n" for n in range(30_000))}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = sorted(map(tuple, import_lines(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    sizes = {name: len(text.encode()) for name, text in texts.items()}
    wanted = [(*name.split("/", 1), sizes[name], n, line) for name, text in texts.items()
              for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [])]
    assert found == sorted(wanted)


def test_import_tasks_follow_the_number_of_lines(spark, tmp_path, monkeypatch):
    from tipster.sources import files
    monkeypatch.setattr(files, "LINES_PER_TASK", 1000)
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "a.csv").write_text("x\n" * 2500)
    found = files.import_lines(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 3 and found.count() == 2500
