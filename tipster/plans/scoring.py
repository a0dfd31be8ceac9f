"""Ready-made scoring jobs over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.operators import backtests, scoring
from tipster.plans.common import Inputs, write_ingest
from tipster.session import work_dir
from tipster.sources import submissions
from tipster.sources.sinks import write_metric_documents
from tipster.sources.tables import FEATURE_COLUMNS


def ingest_submissions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accepted rows of every prediction file as one typed long table, as written.

    Below ``root`` (by default a new folder of this run) lie ``predictions``, by challenge, stage
    and round, and ``files`` with every file's verdict.  A rerun replaces the rounds it judges.
    """
    root = root or work_dir(spark, "ingest")
    write_ingest(spark, data_dir, root)
    return Inputs(spark, data_dir, root).accepted


def rejected_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen prediction files that break a rule, with the first rule broken."""
    return Inputs(spark, data_dir).judgement.rejected_files()


def evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted prediction paired with its realised target."""
    t = Inputs(spark, data_dir)
    return scoring.evaluation_pairs(t.accepted, t("targets"))


def live_round_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, pairs and skipped keys per live round and user."""
    t = Inputs(spark, data_dir)
    accepted = t.accepted_stage("live")
    # Every step over single predictions groups or joins by this key, so none gets more of them in a task.
    accepted = accepted.repartition(submissions.tasks_for(accepted), *scoring.KEY)
    pairs = scoring.evaluation_pairs(accepted, t("targets"))
    return scoring.round_log_loss(pairs, accepted, t("targets"))


def round_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by log loss within each live round."""
    return scoring.round_rankings(live_round_log_loss(spark, data_dir))


def player_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each player's live predictions beat the uninformed forecast by more than luck."""
    return backtests.player_skill(live_round_log_loss(spark, data_dir))


def trailing_user_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and best live log loss over each challenge's last four rounds."""
    return scoring.trailing_form(live_round_log_loss(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of holdout predictions per user."""
    t = Inputs(spark, data_dir)
    return scoring.calibration(scoring.evaluation_pairs(t.accepted_stage("holdout"), t("targets")))


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each live round's perimeter covered by every accepted file."""
    t = Inputs(spark, data_dir)
    scope = scoring.round_scope(t("perimeter"), t("ticker_map"))
    return scoring.coverage(t.accepted_stage("live"), t.files_of_stage("live"), scope)


def holdout_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout log loss and coverage per challenge and user."""
    t = Inputs(spark, data_dir)
    return scoring.holdout_scores(t.accepted_stage("holdout"), t("targets"))


def evaluate_holdout_submissions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Holdout log loss and coverage per challenge and user, with one metrics document each below ``root``."""
    return write_metric_documents(holdout_log_loss(spark, data_dir), root or work_dir(spark, "holdout"), "log_loss")


def targets_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows within each prediction set's date span."""
    t = Inputs(spark, data_dir)
    return scoring.targets_in_range(t.accepted, t("targets"))


def align_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live round's target rows against every player's prediction."""
    t = Inputs(spark, data_dir)
    return scoring.align_with_targets(t.accepted_stage("live"), t.files_of_stage("live"), t("targets"))


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions in wide form, one column per user."""
    t = Inputs(spark, data_dir)
    preds = t.accepted_stage("holdout")
    return scoring.prediction_matrix(preds)


def prediction_quantiles_approx(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and median of each live round's predictions."""
    t = Inputs(spark, data_dir)
    q = F.percentile_approx("pred", [0.1, 0.5, 0.9], accuracy)
    return (t.accepted_stage("live").where(F.col("pred").isNotNull())
            .groupBy("challenge", "round_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("challenge", "round_date", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def distinct_players_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players and keys per live round (HyperLogLog++)."""
    t = Inputs(spark, data_dir)
    return (t.accepted_stage("live").groupBy("challenge", "round_date")
            .agg(F.approx_count_distinct("user_id", rsd).alias("players"),
                 F.approx_count_distinct(F.xxhash64("obs_date", "ticker"), rsd).alias("keys"),
                 F.count(F.lit(1)).alias("lines")))


def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, header, date, prediction and key counts of every prediction file."""
    t = Inputs(spark, data_dir)
    listing = t("objects").select("bucket", "path", "size_bytes")
    lines = t("submission_lines")
    files = submissions.judge_files(lines, listing=listing, num_partitions=submissions.tasks_for(lines)).files
    return files.select("challenge", "path", "size_bytes", "n_lines", "header_ok",
                        "n_bad_shape", "n_undated", "n_bad_date", "n_null_pred",
                        "n_bad_pred", "n_out_of_range", "n_dup_keys", "chosen",
                        "reason", "accepted")


def load_predictions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction file loaded by position; a bad row voids its file."""
    from tipster.sources.files import typed_prediction_rows
    return typed_prediction_rows(Inputs(spark, data_dir)("submission_lines"))


def holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of every player of the hourly regression challenges."""
    lines = Inputs(spark, data_dir)("forecast_lines")
    accepted = submissions.judge_files(lines, layout=submissions.HOURLY).accepted_rows()
    preds = accepted.where((F.col("stage") == "holdout") & F.col("pred").isNotNull())
    pairs = preds.join(submissions.series_targets(lines), ["challenge", "obs_date"])
    return scoring.metric_by_user(pairs, "mape")


# The official metrics and the jobs that score the challenges using them.
OFFICIAL_METRICS = {"log_loss": holdout_log_loss, "mape": holdout_mape}


def publish_challenge_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every player's official holdout metric, also written as one document per player and challenge."""
    scores = [job(spark, data_dir).select("challenge", "user_id", F.lit(name).alias("metric"),
                                          F.col(name).alias("value"), "n_pairs")
              for name, job in OFFICIAL_METRICS.items()]
    return write_metric_documents(reduce(DataFrame.unionByName, scores), root or work_dir(spark, "metrics"))


def player_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every two players' live predictions are, to spot copied submissions."""
    return scoring.player_correlation(Inputs(spark, data_dir).accepted_stage("live"))


def inference_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every live round's perimeter in panel symbols with that date's features.

    Written below ``root`` as one dataset per challenge and round, which a rerun replaces.
    """
    t = Inputs(spark, data_dir)
    rows = scoring.inference_rows(t("perimeter"), t("ticker_map"), t("panel"))
    path = root or work_dir(spark, "inference")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("challenge", "round_date").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(
        "challenge", "round_date", "obs_date", "ticker", F.array(*FEATURE_COLUMNS).alias("features"))
