"""Queries without reference SQL against brute-force computations."""

import numpy as np
from pyspark.sql import functions as F
from tipster.operators import scoring as operators
from tipster.plans import scoring
from tipster.plans.common import Inputs


def _live_values(spark, data_dir):
    rows = (Inputs(spark, data_dir).accepted_stage("live").where(F.col("pred").isNotNull())
            .select("challenge", "round_date", "user_id", "obs_date", "ticker", "pred").collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.challenge, r.round_date), []).append(r)
    return groups


def test_quantiles_lie_within_one_percent_of_rank(spark, sf01):
    groups = _live_values(spark, sf01)
    got = {(r.challenge, r.round_date): r for r in scoring.prediction_quantiles_approx(spark, sf01).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        values = np.sort([r.pred for r in rows])
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_counts_within_five_percent(spark, sf01):
    rows = Inputs(spark, sf01).accepted_stage("live").collect()
    groups = {}
    for x in rows:
        groups.setdefault((x.challenge, x.round_date), []).append(x)
    got = scoring.distinct_players_approx(spark, sf01).collect()
    assert len(got) == len(groups)
    for r in got:
        members = groups[(r.challenge, r.round_date)]
        players = len({x.user_id for x in members})
        keys = len({(x.obs_date, x.ticker) for x in members})
        assert abs(r.players - players) <= 0.05 * players
        assert abs(r.keys - keys) <= 0.05 * keys
        assert r.lines == len(members)


def test_matrix_cells_equal_the_long_rows(spark, sf001):
    wide = scoring.prediction_matrix(spark, sf001)
    users = [c for c in wide.columns if c not in ("challenge", "obs_date", "ticker")]
    long = {(r.challenge, r.obs_date, r.ticker, r.user_id): r.pred
            for r in Inputs(spark, sf001).accepted_stage("holdout").collect()}
    keys = {(c, d, t) for c, d, t, _ in long}
    rows = wide.collect()
    assert len(rows) == len(keys)
    for r in rows:
        for u in users:
            assert r[u] == long.get((r.challenge, r.obs_date, r.ticker, u))


def test_matrix_tasks_follow_the_number_of_cells(spark, monkeypatch):
    monkeypatch.setattr(operators, "CELLS_PER_TASK", 1000)
    rows = spark.range(2000).selectExpr("concat('c', id % 2) AS challenge", "date_add(DATE'2023-01-06', CAST(id % 4 AS int)) AS obs_date",
                                        "CAST(id % 200 AS string) AS ticker", "CAST(id DIV 200 AS string) AS user_id", "id / 2000 AS pred")
    wide = operators.prediction_matrix(rows.repartition(1))
    assert wide.rdd.getNumPartitions() == 3 and wide.count() == 200
