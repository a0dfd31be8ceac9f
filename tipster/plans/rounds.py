"""Ready-made round jobs: members, ensemble fit, blend, prizes, leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.operators import backtests, billing, ensemble, participation, prizes, scoring, validation
from tipster.plans.common import Inputs
from tipster.session import ensure_checkpoint_dir, work_dir
from tipster.sources import sinks


def round_participation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Users with a model per challenge, enrolled or not.

    The enrolled ones are written below ``root`` as the list of each challenge's next round,
    which later stages of that round read.
    """
    ensure_checkpoint_dir(spark)
    t = Inputs(spark, data_dir)
    users = participation.round_participation(t("objects"), t("user_registry")).checkpoint()
    upcoming = participation.next_round(t("objects"))
    sinks.write_active_list(users.join(upcoming, "challenge", "left"), F.col("next_round"), root or work_dir(spark, "active"))
    return users


def pending_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled users still owing predictions for the latest live round."""
    t = Inputs(spark, data_dir)
    return participation.pending_submissions(t("objects"), t("user_registry"))


def reminder_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live addresses not enrolled in each challenge."""
    t = Inputs(spark, data_dir)
    return participation.reminder_audience(t("objects"), t("user_registry"))


def reset_round_flags(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enrolment markers that remain once the latest round's players are cleared.

    The markers of the next round, these and those of the house bots, replace the ones at ``root``.
    """
    ensure_checkpoint_dir(spark)
    t = Inputs(spark, data_dir)
    objects, registry = t("objects"), t("user_registry")
    remaining = participation.remaining_markers(objects, registry, t.files_of_stage("live")).checkpoint()
    renewed = participation.enrol(remaining, registry, participation.bot_accounts(registry),
                                  participation.challenge_names(objects))
    sinks.overwrite_table(renewed, root or work_dir(spark, "markers"))
    return remaining


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live prediction files that landed after the round's collection wait."""
    t = Inputs(spark, data_dir)
    return participation.late_submissions(t("objects").dropDuplicates(["bucket", "path"]))


def round_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each round's schedule from its observation date."""
    return participation.round_calendar(Inputs(spark, data_dir)("perimeter"))


def resolve_job_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live registered users behind each warehouse job e-mail."""
    t = Inputs(spark, data_dir)
    return participation.resolve_job_emails(t("warehouse_jobs"), t("user_registry"))


def shadowed_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction folders with several files; which one the ingest takes."""
    from tipster.sources.submissions import prediction_files
    t = Inputs(spark, data_dir)
    files = prediction_files(t("objects").dropDuplicates(["bucket", "path"]))
    return participation.shadowed_files(files)


def certify_submissions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Artifact and prediction-file checks per user and challenge.

    Below ``root`` every user has either a certificate or a list of issues, in a folder of its
    kind; a rerun replaces them all, so that a user never has both.
    """
    ensure_checkpoint_dir(spark)
    t = Inputs(spark, data_dir)
    checked = validation.certify(t("objects"), t("submission_lines")).checkpoint()
    (validation.quality_documents(checked).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("kind", "challenge", "user_id").text(root or work_dir(spark, "quality")))
    return checked


def participation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per challenge at each stage from first artifact to delivery."""
    t = Inputs(spark, data_dir)
    objects, registry = t("objects"), t("user_registry")
    pat = r"^(artifacts|evaluation)/([^/]+)/"
    any_ = (objects.where(F.col("path").rlike(pat))
            .select(F.col("bucket").alias("challenge"),
                    F.regexp_extract("path", pat, 2).alias("user_id")).distinct()
            .groupBy("challenge").agg(F.count(F.lit(1)).alias("n_any")))
    rp = participation.round_participation(objects, registry)
    model = rp.groupBy("challenge").agg(F.count(F.lit(1)).alias("n_model"),
                                        F.count_if("active").alias("n_active"))
    cert = (validation.certify(objects, t("submission_lines")).groupBy("challenge")
            .agg(F.count_if("certified").alias("n_certified")))
    latest = participation.latest_live_round(objects)
    delivered = (t.files_of_stage("live").select("challenge", "round_date", "user_id")
                 .distinct().join(latest, ["challenge", "round_date"], "left_semi")
                 .groupBy("challenge").agg(F.count(F.lit(1)).alias("n_delivered")))
    pending = (participation.pending_submissions(objects, registry).groupBy("challenge")
               .agg(F.count(F.lit(1)).alias("n_pending")))
    names = any_.select("challenge").unionByName(model.select("challenge")).distinct()
    out = names
    for part in (any_, model, cert, delivered, pending):
        out = out.join(part, "challenge", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("challenge", z("n_any"), z("n_model"), z("n_certified"),
                      z("n_active"), z("n_delivered"), z("n_pending"))


def ensemble_members(t: Inputs) -> DataFrame:
    """Per challenge: users with an accepted holdout file, a model artifact and
    an enrolment marker in their own bucket."""
    objects = t("objects")
    holdout_users = t.files_of_stage("holdout").select("challenge", "user_id").distinct()
    markers = participation.active_markers(objects)
    return (holdout_users
            .join(participation.artifact_users(objects), ["challenge", "user_id"])
            .join(t("user_registry").select("user_id", "bucket_id"), "user_id")
            .join(markers, ["challenge", "bucket_id"], "left_semi")
            .select("challenge", "user_id"))


def _fit_inputs(t: Inputs):
    members = ensemble_members(t)
    preds = (t.accepted_stage("holdout")
             .join(members, ["challenge", "user_id"], "left_semi"))
    days = scoring.expand_days(scoring.date_span(preds, ["challenge"]))
    rows = (days.join(scoring.known_targets(t("targets")), ["challenge", "obs_date"])
            .select("challenge", "obs_date", "ticker", "target").distinct())
    if missing := preds.select("challenge").distinct().join(rows, "challenge", "left_anti").first():
        raise ValueError(f"no target row for the predictions of {missing.challenge}")
    return members, preds, rows


def _fitted(spark: SparkSession, t: Inputs) -> DataFrame:
    members, preds, rows = _fit_inputs(t)
    return ensemble.fit_weights(spark, rows, preds, members, ["challenge"])


def fit_round_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplex-constrained log-loss weights per challenge over holdout predictions."""
    return _fitted(spark, Inputs(spark, data_dir))


def ensemble_vs_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted ensemble loss against the best single member and the uniform blend."""
    t = Inputs(spark, data_dir)
    members, preds, rows = _fit_inputs(t)
    fitted = ensemble.fit_weights(spark, rows, preds, members, ["challenge"])
    return prizes.compare_with_members(rows, preds, members, fitted)


def member_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse each challenge's best possible blend becomes without each member."""
    members, preds, rows = _fit_inputs(Inputs(spark, data_dir))
    return backtests.member_contribution(spark, rows, preds, members)


def walk_forward_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble weights learned anew each week on all earlier live rounds, scored on the next one."""
    t = Inputs(spark, data_dir)
    live = t.accepted_stage("live")
    return backtests.walk_forward(spark, scoring.round_target_rows(live, t("targets")), live,
                                  scoring.live_players(t.files_of_stage("live")))


def blend_live_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live round blended with the challenge's fitted weights."""
    t = Inputs(spark, data_dir)
    weights = _fitted(spark, t)
    live = t.accepted_stage("live")
    return scoring.blend(live, weights)


def _settlement(spark: SparkSession, t: Inputs, latest_only: bool = False) -> DataFrame:
    """Shares and payouts of every settled round, or of those on the latest settled date."""
    live = t.accepted_stage("live")
    rows = scoring.round_target_rows(live, t("targets"))
    players = scoring.live_players(t.files_of_stage("live"))
    players = players.join(rows.select("challenge", "round_date").distinct(),
                           ["challenge", "round_date"], "left_semi")
    if latest_only:
        latest = F.col("round_date") == F.lit(players.agg(F.max("round_date")).first()[0])
        live, rows, players = live.where(latest), rows.where(latest), players.where(latest)
    weights = ensemble.fit_weights(spark, rows, live, players, ["challenge", "round_date"])
    return prizes.shares_and_payouts(weights)


def settle_round_prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prize shares and payouts of every live round with realised targets."""
    return _settlement(spark, Inputs(spark, data_dir))


def refresh_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the latest settled prize round."""
    t = Inputs(spark, data_dir)
    return prizes.leaderboard(_settlement(spark, t, latest_only=True), t("user_registry"))


def prize_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of every settled round's prizes across its players."""
    return prizes.prize_concentration(_settlement(spark, Inputs(spark, data_dir)))


def round_cost_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced cloud usage behind each player's live file next to the prize that it earned."""
    t = Inputs(spark, data_dir)
    cost = billing.cost_of_files(t.files_of_stage("live"), t("workflow_runs"), t("cloud_usage"), t("rate_card"))
    prize = _settlement(spark, t).select("challenge", F.col("ref_date").alias("round_date"), "user_id",
                                         F.col("payout").cast("decimal(18,2)").alias("prize"))
    return cost.join(prize, ["challenge", "round_date", "user_id"], "left")


def ensemble_live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the published forecast on each live round next to the players' own."""
    t = Inputs(spark, data_dir)
    accepted, targets = t.accepted, t("targets")
    players = scoring.round_log_loss(scoring.evaluation_pairs(accepted, targets), accepted, targets)
    return scoring.forecast_performance(scoring.blend(t.accepted_stage("live"), _fitted(spark, t)), targets, players)
