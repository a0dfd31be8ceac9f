"""Shared inputs of the ready-made jobs: typed tables and judged submissions."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.session import ensure_checkpoint_dir
from tipster.sources.sinks import clear_partitions
from tipster.sources.submissions import FileJudgement, judge_files, key_rows, tasks_for, write_predictions_table
from tipster.sources.tables import read_table


PREDICTION_DDL = ("challenge string, stage string, round_date date, user_id string, "
                  "obs_date date, ticker string, pred double")
# Where each stage's prediction files lie in a bucket.
STAGE_PREFIXES = {"holdout": "evaluation/", "live": "inference/"}


class Inputs:
    """Lazily read tables of one data folder and derived submission views.

    ``ingested`` may name a folder that ``write_ingest`` wrote for the same data: accepted
    predictions and file verdicts are then read from it instead of judging the raw lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str, ingested: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ingested = ingested
        self._by_stage: dict[str, FileJudgement] = {}

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _judge(self, lines: DataFrame) -> FileJudgement:
        """Prediction files judged once per job.

        The per-key aggregate is checkpointed into the session's checkpoint
        folder: every later use (file verdicts, accepted rows, several
        consumers in one job) reads it instead of re-parsing the lines, and
        the lineage is cut, so a lost executor does not replay the parse.
        So are the verdicts, one row per file, which nearly every use needs.
        """
        ensure_checkpoint_dir(self.spark)
        judged = judge_files(lines, keys=key_rows(lines, tasks_for(lines)).checkpoint(eager=True))
        return replace(judged, files=judged.files.checkpoint())

    @cached_property
    def judgement(self) -> FileJudgement:
        """All prediction files, judged."""
        return self._judge(self("submission_lines"))

    def _judgement_of(self, stage: str) -> FileJudgement:
        """At least the stage's files; the other stage's lines are read only if a job needs both."""
        if "judgement" in self.__dict__:
            return self.judgement
        if stage not in self._by_stage:
            lines = self("submission_lines").where(F.col("path").startswith(STAGE_PREFIXES[stage]))
            self._by_stage[stage] = self._judge(lines)
        return self._by_stage[stage]

    @property
    def accepted(self) -> DataFrame:
        """Accepted prediction rows, one chosen file per user and round."""
        if self.ingested:
            schema = self.spark.createDataFrame([], PREDICTION_DDL).schema
            return (self.spark.read.schema(schema).parquet(f"{self.ingested}/predictions")
                    .select(*schema.fieldNames()))
        return self.judgement.accepted_rows()

    def accepted_stage(self, stage: str) -> DataFrame:
        rows = self.accepted if self.ingested else self._judgement_of(stage).accepted_rows()
        return rows.where(F.col("stage") == stage)

    def files_of_stage(self, stage: str) -> DataFrame:
        if self.ingested:
            schema = judge_files(self("submission_lines")).files.schema
            files = self.spark.read.schema(schema).parquet(f"{self.ingested}/files")
        else:
            files = self._judgement_of(stage).files
        return files.where(F.col("accepted") & (F.col("stage") == stage))


def write_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Judge every prediction file once and write the accepted rows (by
    challenge, stage and round_date) and the file verdicts under ``out_dir``,
    for ``Inputs`` to read.

    A rerun replaces the rounds it judges, also those that no longer have an accepted file,
    and leaves the others in place.  Verdicts give each rejected file's first broken rule.
    """
    t = Inputs(spark, data_dir)
    files, place = t.judgement.files, ["challenge", "stage", "round_date"]
    none_left = files.groupBy(*place).agg(F.max("accepted").alias("any")).where("NOT any").select(*place)
    clear_partitions(none_left, f"{out_dir}/predictions", spark.createDataFrame([], PREDICTION_DDL).schema)
    write_predictions_table(t.judgement.accepted_rows(), f"{out_dir}/predictions")
    (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*place).parquet(f"{out_dir}/files"))
