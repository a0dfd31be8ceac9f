"""Ensemble fit, blending, prizes and the calendar."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import d, table
from tipster.functions import metrics
from tipster.operators import participation, scoring
from tipster.plans import scoring as scoring_jobs

KEYS = ["challenge", "obs_date", "ticker"]


def _loss(w, P, y, eps=1e-15):
    q = np.clip(P @ w, eps, 1 - eps)
    return -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))


def test_missing_prediction_is_half_when_fitting_and_zero_when_blending(spark):
    day = d(2023, 7, 7)
    schema = "challenge string, round_date date, user_id string, obs_date date, ticker string, pred double"
    preds = spark.createDataFrame([("c", day, "a", day, "X", 0.8)], schema)
    weights = spark.createDataFrame([("c", "a", 0.5), ("c", "b", 0.5)],
                                    "challenge string, user_id string, weight double")
    assert [r.pred for r in scoring.blend(preds, weights).collect()] == [0.4]
    files = spark.createDataFrame([("c", day, "a"), ("c", day, "b")],
                                  "challenge string, round_date date, user_id string")
    targets = spark.createDataFrame([(day, "X", 1, "c")],
                                    "obs_date date, ticker string, target_variable long, challenge string")
    aligned = scoring.align_with_targets(preds.withColumn("stage", F.lit("live")), files, targets)
    rows = {r.user_id: (r.pred, r.filled) for r in aligned.collect()}
    assert rows == {"a": (0.8, False), "b": (0.5, True)}
    blended_fit = sum(0.5 * p for p, _ in rows.values())
    assert abs(blended_fit - 0.65) < 1e-12


def test_round_calendar_example(spark):
    per = spark.createDataFrame([(d(2022, 10, 21), "X", "c")], "obs_date date, ticker string, challenge string")
    r = participation.round_calendar(per).collect()[0]
    assert r.interval_start == d(2022, 10, 16) and r.prize_ref_date == d(2022, 10, 14)
    assert str(r.ensemble_run_at) == "2022-10-23 18:00:00"


def test_log_loss_and_mape_examples(spark):
    df = spark.createDataFrame([(1.0, 0.5), (0.0, 0.5)], "y double, p double")
    assert abs(df.agg(metrics.log_loss(F.col("y"), F.col("p"))).first()[0] - 0.693147) < 1e-6
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "y double, p double")
    assert abs(df.agg(metrics.mape(F.col("y"), F.col("p"))).first()[0] - 0.1) < 1e-12


def test_rank_ties_share_a_rank(spark):
    scores = spark.createDataFrame(
        [("c", d(2023, 7, 7), "a", 0.5), ("c", d(2023, 7, 7), "b", 0.5 + 1e-15),
         ("c", d(2023, 7, 7), "c", 0.7)],
        "challenge string, round_date date, user_id string, log_loss double")
    got = {r.user_id: (r.rank, r.percentile) for r in scoring.round_rankings(scores).collect()}
    assert got == {"a": (1, 0.0), "b": (1, 0.0), "c": (3, 2 / 3)}


def test_fitted_ensemble_beats_members_and_uniform_on_the_tables(spark, sf01):
    from tipster.plans import rounds
    for r in rounds.ensemble_vs_members(spark, sf01).collect():
        assert r.ensemble_loss <= min(r.best_loss, r.uniform_loss) + 1e-6


def test_settled_shares_sum_to_one_and_payouts_to_the_pool(spark, sf01):
    from tipster.plans import rounds
    per_round = (rounds.settle_round_prizes(spark, sf01).groupBy("challenge", "ref_date")
                 .agg(F.sum("share").alias("s"), F.sum("payout").alias("p"), F.count("*").alias("n"))
                 .collect())
    assert per_round
    for r in per_round:
        assert abs(float(r.s) - 1) < 1e-9
        assert abs(float(r.p) - 50) <= 0.005 * r.n + 1e-9


def test_enrolment_adds_live_users_once(spark):
    from tests.helpers import table, ts
    registry = table(spark, "user_registry", [
        {"user_id": "bot", "user_email": "b@bots.platform.example.net", "bucket_id": "bb"},
        {"user_id": "gone", "user_email": "g@bots.platform.example.net", "bucket_id": "gb",
         "deleted_on": ts(2023, 1, 1)},
        {"user_id": "human", "user_email": "h@example.org", "bucket_id": "hb"}])
    markers = spark.createDataFrame([("c", "human", "hb")], "challenge string, user_id string, bucket_id string")
    challenges = spark.createDataFrame([("c",)], "challenge string")
    bots = participation.bot_accounts(registry)
    once = participation.enrol(markers, registry, bots, challenges)
    twice = participation.enrol(once, registry, bots, challenges)
    assert sorted(map(tuple, once.collect())) == [("c", "bot", "bb"), ("c", "human", "hb")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_inference_dataset_keeps_unmapped_symbols_and_replaces_rounds(spark, tmp_path):
    day = d(2023, 7, 7)
    table(spark, "perimeter", [{"challenge": c, "obs_date": day, "ticker": t}
                               for c, t in (("one", "A"), ("two", "A"), ("one", "B"), ("one", "C"))]
          + [{"challenge": "one", "ticker": "A"}]).write.parquet(str(tmp_path / "perimeter.parquet"))
    table(spark, "ticker_map", [{"bloomberg_ticker": "A", "yahoo_ticker": "a"}, {"bloomberg_ticker": "B"},
                                {"yahoo_ticker": "c"}]).write.parquet(str(tmp_path / "ticker_map.parquet"))
    table(spark, "panel", [{"challenge": "one", "layer": "inference", "obs_date": day, "ticker": "a", "ret_open_1w": 0.5},
                           {"challenge": "one", "layer": "train", "obs_date": day, "ticker": "a"}]
          ).write.parquet(str(tmp_path / "panel.parquet"))
    for _ in range(2):
        rows = scoring_jobs.inference_dataset(spark, str(tmp_path), str(tmp_path / "out")).collect()
        found = sorted((r.challenge, r.ticker or "", r.features[0] or 0) for r in rows)
        assert found == [("one", "", 0), ("one", "", 0), ("one", "a", 0.5), ("two", "", 0)]


def test_player_correlation_stays_within_a_challenge(spark):
    preds = spark.createDataFrame(
        [(c, d(2023, 7, 7), u, d(2023, 7, 7), t, p) for c, u, values in (
            ("one", "x", (0.1, 0.9, 0.4)), ("one", "y", (0.1, 0.9, 0.4)), ("one", "z", (0.5, 0.5, None)),
            ("two", "x", (0.1, 0.2, 0.3)), ("two", "w", (0.3, 0.2, 0.1))) for t, p in zip("ABC", values)],
        "challenge string, round_date date, user_id string, obs_date date, ticker string, pred double")
    found = {(r.challenge, r.user_a, r.user_b): (r.n_common, r.n_equal, r.correlation and round(r.correlation, 9))
             for r in scoring.player_correlation(preds).collect()}
    assert found == {("one", "x", "y"): (3, 3, 1.0), ("one", "x", "z"): (2, 0, None), ("one", "y", "z"): (2, 0, None),
                     ("two", "w", "x"): (3, 1, -1.0)}
