"""Continuous ingest of prediction files as their lines land.

Each micro-batch of lines is staged by round, then every round the batch touched
is judged again over all its staged lines, and its accepted rows are written as
the round's new version.  Lines of other rounds are not read again.  Only the newest version of a round is read, so a
later file that supersedes an earlier chosen one replaces its rows even when
it is itself rejected, and the final table equals the batch ingest over the
same lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipster.session import ensure_checkpoint_dir
from tipster.sources.submissions import judge_files, key_rows, prediction_files, tasks_for
from tipster.sources.tables import SCHEMAS
from tipster.streaming.runner import exists, read_batches, run_to_end, write_batch

PARTITION = ("challenge", "stage", "round_date")
PREDICTION_SCHEMA = ("challenge string, stage string, round_date date, user_id string, "
                     "obs_date date, ticker string, pred double")


STAGED_SCHEMA = T.StructType([*SCHEMAS["submission_lines"].fields, T.StructField("challenge", T.StringType()),
                              T.StructField("stage", T.StringType()), T.StructField("round_date", T.DateType())])


def _of_rounds(staged: DataFrame, touched: DataFrame) -> DataFrame:
    """The staged lines of the touched rounds; their challenges and dates choose the folders that are read."""
    rounds = touched.collect()  # as many as the batch has rounds, which the calendar bounds
    dates = {r.round_date for r in rounds}
    dated = F.col("round_date").isin([x for x in dates if x])
    near = F.col("challenge").isin(list({r.challenge for r in rounds})) & (
        dated | F.col("round_date").isNull() if None in dates else dated)
    same = [staged[c].eqNullSafe(touched[c]) for c in PARTITION]
    return staged.where(near).join(touched, same, "left_semi").select("bucket", "path", "line_no", "line")


def whole_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """The lines of files that have all their bytes; files that ``listing`` (bucket, path, size_bytes) lacks count as whole."""
    file = ["bucket", "path"]
    size = listing.groupBy(*file).agg(F.max("size_bytes").alias("size"))
    arrived = lines.groupBy(*file).agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    return lines.join(arrived.join(size, file).where("bytes < size"), file, "left_anti")


def ingest_stream(spark: SparkSession, lines_stream: DataFrame, root: str, listing: DataFrame | None = None) -> None:
    """Stage lines, rejudge touched rounds and write their new versions.

    With a ``listing`` of the uploaded objects, a file counts only once all its lines are in.
    Without one, it is judged by the lines that have come, and again with every later one.
    """
    ensure_checkpoint_dir(spark)
    staged_path = f"{root}/staged_lines"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(prediction_files(batch).select(*STAGED_SCHEMA.fieldNames()), staged_path, batch_id, PARTITION)
        touched = read_batches(spark, staged_path, STAGED_SCHEMA, only=batch_id).select(*PARTITION).distinct()
        lines = _of_rounds(read_batches(spark, staged_path, STAGED_SCHEMA), touched)
        if listing is not None:
            lines = whole_files(lines, listing)
        keys = key_rows(lines, tasks_for(lines)).checkpoint()
        judged = judge_files(lines, keys=keys)
        judged = replace(judged, files=judged.files.checkpoint())
        write_batch(judged.accepted_rows(), f"{root}/predictions", batch_id, PARTITION)
        write_batch(judged.rejected_files(), f"{root}/rejected_files", batch_id)
        # Last, so that a version is read only once all its rows are there.
        write_batch(touched, f"{root}/versions", batch_id)

    run_to_end(lines_stream.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The accepted rows of every round's newest version."""
    path = f"{root}/predictions"
    schema = spark.createDataFrame([], PREDICTION_SCHEMA).schema
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{PREDICTION_SCHEMA}, batch_id long").parquet(path)
    versions = spark.read.schema("challenge string, stage string, round_date date, batch_id long").parquet(f"{root}/versions")
    newest = versions.groupBy(*PARTITION).agg(F.max("batch_id").alias("batch_id"))
    same = [rows[c].eqNullSafe(newest[c]) for c in [*PARTITION, "batch_id"]]
    return rows.join(newest, same, "left_semi").select(*schema.fieldNames())
