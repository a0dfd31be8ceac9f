"""Scoring of accepted predictions against realised targets.

Inputs are the long prediction table of accepted files (challenge, stage,
round_date, user_id, obs_date, ticker, pred) and the targets table.  All
users, rounds and challenges are scored together: each job is a join on
(challenge, obs_date, ticker) followed by a hash aggregate, so the work is
spread by key and never gathered per user.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipster.functions import metrics
from tipster.sources.tables import FEATURE_COLUMNS

KEY = ["challenge", "obs_date", "ticker"]
ROUND = ["challenge", "round_date"]


def known_targets(targets: DataFrame) -> DataFrame:
    """Target rows with a realised value: challenge, obs_date, ticker, target."""
    return (targets.where(F.col("target_variable").isNotNull())
            .select(*KEY, F.col("target_variable").alias("target")))


def evaluation_pairs(accepted: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join of non-null predictions with realised targets.

    A repeated target row pairs again; unmatched rows on either side drop.
    """
    preds = accepted.where(F.col("pred").isNotNull())
    return (preds.join(known_targets(targets), KEY)
            .select("challenge", "stage", "round_date", "user_id", "obs_date",
                    "ticker", "target", "pred"))


def round_log_loss(pairs: DataFrame, accepted: DataFrame, targets: DataFrame,
                   eps: float = metrics.LOG_LOSS_EPS) -> DataFrame:
    """Per live round and user: pairs, clipped log loss and skipped keys.

    A skipped key is a realised target dated on the round that the user did
    not predict with a value in the round's file.
    """
    live = pairs.where(F.col("stage") == "live")
    scores = (live.groupBy("challenge", "round_date", "user_id")
              .agg(F.count(F.lit(1)).alias("n_pairs"),
                   metrics.log_loss(F.col("target"), F.col("pred"), eps).alias("log_loss")))
    keys = known_targets(targets).select(*KEY).distinct()
    per_date = keys.groupBy("challenge", "obs_date").agg(F.count(F.lit(1)).alias("n_keys"))
    covered = (accepted.where((F.col("stage") == "live") & F.col("pred").isNotNull()
                              & (F.col("obs_date") == F.col("round_date")))
               .select("challenge", "round_date", "user_id", "obs_date", "ticker")
               .distinct()
               .join(keys, KEY, "left_semi")
               .groupBy("challenge", "round_date", "user_id")
               .agg(F.count(F.lit(1)).alias("n_covered")))
    return (scores
            .join(per_date.withColumnRenamed("obs_date", "round_date"), ROUND, "left")
            .join(covered, ["challenge", "round_date", "user_id"], "left")
            .select("challenge", "round_date", "user_id", "n_pairs",
                    (F.coalesce("n_keys", F.lit(0)) - F.coalesce("n_covered", F.lit(0)))
                    .cast("long").alias("n_skipped"),
                    "log_loss"))


def significant(x, digits: int = 12):
    """A double rounded to a number of significant digits (for tie tests)."""
    return F.format_string(f"%.{digits - 1}e", x).cast("double")


def round_rankings(scores: DataFrame) -> DataFrame:
    """Competition ranks of users within each round, best log loss first."""
    w = Window.partitionBy(*ROUND)
    return (scores
            .withColumn("_key", significant(F.col("log_loss")))
            .withColumn("rank", F.rank().over(w.orderBy("_key")).cast("int"))
            .withColumn("n_players", F.count(F.lit(1)).over(w))
            .select("challenge", "round_date", "user_id", "log_loss", "rank", "n_players",
                    ((F.col("rank") - 1) / F.col("n_players")).alias("percentile")))


def trailing_form(scores: DataFrame, window_rounds: int = 4) -> DataFrame:
    """Mean and best log loss of each user over the challenge's last rounds.

    Rounds are numbered per challenge; a user's window is a range over that
    number, so rounds the user skipped shorten the window instead of
    reaching further back.
    """
    rounds = (scores.select(*ROUND).distinct()
              .withColumn("round_no", F.dense_rank().over(
                  Window.partitionBy("challenge").orderBy("round_date"))))
    w = (Window.partitionBy("challenge", "user_id").orderBy("round_no")
         .rangeBetween(-(window_rounds - 1), 0))
    return (scores.join(rounds, ROUND)
            .select("challenge", "round_date", "user_id",
                    F.count(F.lit(1)).over(w).cast("int").alias("n_rounds"),
                    F.avg("log_loss").over(w).alias("form"),
                    F.min("log_loss").over(w).alias("best")))


def calibration(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table of holdout predictions in equal-width bins."""
    b = F.least(F.greatest(F.floor(F.col("pred") * bins), F.lit(0)), F.lit(bins - 1))
    return (pairs.where(F.col("stage") == "holdout")
            .withColumn("bin", b.cast("int"))
            .groupBy("challenge", "user_id", "bin")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("pred").alias("mean_pred"),
                 F.avg("target").cast("double").alias("hit_rate"))
            .withColumn("gap", F.col("mean_pred") - F.col("hit_rate")))


def round_scope(perimeter: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Distinct (challenge, obs_date, ticker) in scope, in panel symbols."""
    symbols = (ticker_map.where(F.col("yahoo_ticker").isNotNull())
               .select("bloomberg_ticker", "yahoo_ticker"))
    return (perimeter.join(symbols, perimeter["ticker"] == symbols["bloomberg_ticker"])
            .select("challenge", "obs_date", F.col("yahoo_ticker").alias("ticker"))
            .distinct())


def coverage(accepted: DataFrame, live_files: DataFrame, scope: DataFrame) -> DataFrame:
    """How much of each round's scope every accepted live file predicts."""
    predicted = (accepted.where((F.col("stage") == "live") & F.col("pred").isNotNull())
                 .select("challenge", "round_date", "user_id", "obs_date", "ticker")
                 .distinct())
    round_scope_ = scope.withColumn("round_date", F.col("obs_date"))
    n_scope = round_scope_.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_scope"))
    n_pred = predicted.groupBy(*ROUND, "user_id").agg(F.count(F.lit(1)).alias("n_predicted"))
    n_cov = (predicted.join(round_scope_, [*ROUND, "obs_date", "ticker"], "left_semi")
             .groupBy(*ROUND, "user_id").agg(F.count(F.lit(1)).alias("n_covered")))
    users = live_files.select(*ROUND, "user_id").distinct()
    out = (users.join(n_pred, [*ROUND, "user_id"], "left")
           .join(n_scope, ROUND, "left")
           .join(n_cov, [*ROUND, "user_id"], "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select(*ROUND, "user_id", z("n_predicted").alias("n_predicted"),
                      z("n_scope").alias("n_scope"), z("n_covered").alias("n_covered"),
                      F.when(z("n_scope") > 0, z("n_covered") / z("n_scope"))
                      .alias("coverage"))


def holdout_scores(accepted: DataFrame, targets: DataFrame,
                   eps: float = metrics.LOG_LOSS_EPS) -> DataFrame:
    """Per challenge and user: holdout pairs, predictions, reachable targets
    and clipped log loss.  Skipped keys are not penalised."""
    preds = accepted.where((F.col("stage") == "holdout") & F.col("pred").isNotNull())
    known = known_targets(targets)
    pairs = preds.join(known, KEY)
    scores = (pairs.groupBy("challenge", "user_id")
              .agg(F.count(F.lit(1)).alias("n_pairs"),
                   metrics.log_loss(F.col("target"), F.col("pred"), eps).alias("log_loss")))
    n_pred = preds.groupBy("challenge", "user_id").agg(F.count(F.lit(1)).alias("n_predicted"))
    dates = preds.select("challenge", "user_id", "obs_date").distinct()
    n_targets = (dates.join(known.select(*KEY).distinct(), ["challenge", "obs_date"])
                 .groupBy("challenge", "user_id").agg(F.count(F.lit(1)).alias("n_targets")))
    return (scores.join(n_pred, ["challenge", "user_id"])
            .join(n_targets, ["challenge", "user_id"], "left")
            .select("challenge", "user_id", "n_pairs", "n_predicted",
                    F.coalesce("n_targets", F.lit(0)).cast("long").alias("n_targets"),
                    "log_loss"))


def metric_by_user(pairs: DataFrame, metric: str = "log_loss") -> DataFrame:
    """A named challenge metric per challenge and user over given pairs.

    A challenge brings its own by adding it to ``metrics.METRICS``.
    """
    fn = metrics.METRICS[metric]
    if isinstance(fn, metrics.SummedMetric):
        return fn.score(pairs, ["challenge", "user_id"], metric)
    return (pairs.groupBy("challenge", "user_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 fn(F.col("target").cast("double"), F.col("pred")).alias(metric)))


def date_span(df: DataFrame, by: list[str]) -> DataFrame:
    """Least and greatest obs_date per group."""
    return df.groupBy(*by).agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi"))


def expand_days(spans: DataFrame) -> DataFrame:
    """One row per calendar day of each [lo, hi] span.

    Turning a date range into its days lets a range condition run as an
    equi-join on (challenge, obs_date); the expansion is bounded by the
    calendar length, not by the data.
    """
    return spans.withColumn("obs_date", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))))


def targets_in_range(accepted: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored target rows dated within each prediction set's date span.

    A prediction set (challenge, stage, round_date) with no target row in
    its span makes the job fail when it runs.
    """
    groups = ["challenge", "stage", "round_date"]
    days = expand_days(date_span(accepted, groups))
    rows = (days.join(targets, ["challenge", "obs_date"])
            .select(*groups, "obs_date", "ticker", "target_variable"))
    seen = rows.select(*(F.col(c).alias(f"_{c}") for c in groups), F.lit(1).alias("_seen")).distinct()
    wanted = days.select(*groups).distinct()
    found = (wanted.join(seen, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]), "left")
             .groupBy(*groups).agg(F.count("_seen").alias("_found")))
    # The error stands in a filter, which no choice of result columns can prune.
    error = F.raise_error(F.concat(F.lit("no target row for predictions of "), F.col("challenge"), F.lit(" "),
                                   F.col("stage"), F.lit(" "), F.coalesce(F.col("round_date").cast("string"), F.lit("-"))))
    missing = found.where(F.when(F.col("_found") == 0, error.cast("boolean")).otherwise(F.lit(False)))
    return rows.unionByName(missing.select(*groups), allowMissingColumns=True)


def live_players(live_files: DataFrame) -> DataFrame:
    """Users with an accepted live file per (challenge, round_date)."""
    return live_files.select(*ROUND, "user_id").distinct()


def round_target_rows(accepted_live: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct realised (obs_date, ticker, target) rows of each live round,
    dated between the round players' earliest and latest obs_date."""
    days = expand_days(date_span(accepted_live, ROUND))
    return (days.join(known_targets(targets), ["challenge", "obs_date"])
            .select(*ROUND, "obs_date", "ticker", "target").distinct())


# Buckets a round's target rows are spread over when every row meets every
# player, so that one large round does not build its product in one task.
PRODUCT_SALT = 16


def salted_product(rows: DataFrame, people: DataFrame, keys: list[str],
                   spread_by: str, buckets: int = PRODUCT_SALT) -> DataFrame:
    """Pair every row with every person of the same key, spread over tasks.

    Rows get a bucket from a hash of ``spread_by``; people are repeated
    once per bucket.  The join key then carries the bucket, so the product
    of one key is built by ``buckets`` tasks instead of one.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    salted_people = people.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_rows.join(salted_people, [*keys, "_salt"]).drop("_salt")


def align_with_targets(accepted: DataFrame, live_files: DataFrame,
                       targets: DataFrame, fill: float = 0.5) -> DataFrame:
    """Every live round's target rows against every player's prediction.

    Missing or null predictions become ``fill``; predictions with no target
    row are dropped.  The output has one row per (target row, player).
    """
    live = accepted.where(F.col("stage") == "live")
    rows = round_target_rows(live, targets)
    players = live_players(live_files)
    preds = live.select(*ROUND, "user_id", "obs_date", "ticker", "pred")
    return (salted_product(rows, players, ROUND, "ticker")
            .join(preds, [*ROUND, "user_id", "obs_date", "ticker"], "left")
            .select(*ROUND, "obs_date", "ticker", "user_id",
                    F.col("target").cast("int").alias("target"),
                    F.coalesce("pred", F.lit(fill)).alias("pred"),
                    F.col("pred").isNull().alias("filled")))


def blend(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted sum of predictions per (challenge, round_date, obs_date, ticker).

    ``weights`` (challenge, user_id, weight) is one row per member; a member
    with no prediction for a key adds zero and weights are not renormalised.
    """
    w = weights.select("challenge", "user_id", "weight")
    return (predictions.where(F.col("pred").isNotNull())
            .join(w, ["challenge", "user_id"])
            .groupBy("challenge", "round_date", "obs_date", "ticker")
            .agg(F.sum(F.col("weight") * F.col("pred")).alias("pred")))


# Cells of the wide form that one task builds.
CELLS_PER_TASK = 4_000_000


def prediction_matrix(predictions: DataFrame, users: list[str] | None = None) -> DataFrame:
    """Wide form: one prediction column per user, outer-joined on the key.

    A row is as wide as there are users, so the number of tasks follows the number of cells.
    """
    if users is None:
        users = [r.user_id for r in predictions.select("user_id").distinct().sort("user_id").collect()]
    cells = predictions.select(*KEY).distinct().count() * len(users)
    return (predictions.repartition(cells // CELLS_PER_TASK + 1, *KEY)
            .groupBy(*KEY).pivot("user_id", users).agg(F.first("pred")))


def player_correlation(predictions: DataFrame) -> DataFrame:
    """Pearson correlation of every two players' live predictions over the keys both predicted.

    One row per challenge and pair of players with a common key; null where one
    of them always predicted the same there.  Each pair's sums are added up
    before the shuffle, so no task holds a pair's rows.
    """
    key = ["challenge", "round_date", "obs_date", "ticker"]
    rows = predictions.where(F.col("pred").isNotNull())
    one = rows.select(*key, F.col("user_id").alias("user_a"), F.col("pred").alias("a"))
    two = rows.select(*key, F.col("user_id").alias("user_b"), F.col("pred").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Not corr(): with ANSI errors on, it fails where a player's values are all equal.
    ratio = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    within = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return (one.join(two, key).where("user_a < user_b")
            .groupBy("challenge", "user_a", "user_b")
            .agg(F.count(F.lit(1)).alias("n_common"), F.count_if(F.col("a") == F.col("b")).alias("n_equal"),
                 F.when(ratio.isNotNull(), within).alias("correlation")))


def inference_rows(perimeter: DataFrame, ticker_map: DataFrame, panel: DataFrame) -> DataFrame:
    """Every perimeter row of a round with the panel row of its mapped symbol.

    Symbols without a map entry, and entries without a panel row, keep a row of nulls.
    """
    scope = perimeter.where(F.col("obs_date").isNotNull()).select(
        "challenge", F.col("obs_date").alias("round_date"), F.col("ticker").alias("bloomberg_ticker"))
    mapped = scope.join(ticker_map.select("bloomberg_ticker", "yahoo_ticker"), "bloomberg_ticker", "left")
    features = panel.where(F.col("layer") == "inference").select(
        F.col("challenge").alias("_challenge"), "obs_date", "ticker", *FEATURE_COLUMNS)
    same = ((F.col("challenge") == F.col("_challenge")) & (F.col("round_date") == F.col("obs_date"))
            & (F.col("yahoo_ticker") == F.col("ticker")))
    return mapped.join(features, same, "left").select(
        "challenge", "round_date", "obs_date", "ticker", *FEATURE_COLUMNS)


def forecast_performance(forecast: DataFrame, targets: DataFrame, players: DataFrame) -> DataFrame:
    """Log loss of each round's published forecast next to its players' own (``log_loss``)."""
    own = (forecast.join(known_targets(targets), KEY).groupBy(*ROUND)
           .agg(F.count(F.lit(1)).alias("n_pairs"),
                metrics.log_loss(F.col("target"), F.col("pred")).alias("ensemble_loss")))
    return (own.join(players.select(*ROUND, "log_loss"), ROUND, "left")
            .groupBy(*ROUND, "n_pairs", "ensemble_loss")
            .agg(F.count("log_loss").alias("n_players"), F.median("log_loss").alias("median_loss"),
                 F.count_if(F.col("log_loss") < F.col("ensemble_loss")).alias("n_better")))
