"""What challenges and participants bring themselves: metrics in Python and feature SQL."""

import numpy as np
import pytest

from tipster.functions import metrics
from tipster.operators import scoring


def test_a_challenge_brings_its_own_metric(spark, monkeypatch):
    # The correlation of prediction and target, from sums.
    own = metrics.SummedMetric(
        lambda y, p: np.array([len(y), y.sum(), p.sum(), (y * y).sum(), (p * p).sum(), (y * p).sum()]),
        lambda s: (s[0] * s[5] - s[1] * s[2]) / np.sqrt((s[0] * s[3] - s[1] ** 2) * (s[0] * s[4] - s[2] ** 2)))
    monkeypatch.setitem(metrics.METRICS, "correlation", own)
    rng = np.random.RandomState(4)
    rows = [("c", u, int(rng.randint(2)), float(rng.rand())) for u in ("a", "b", None) for _ in range(50)]
    pairs = spark.createDataFrame(rows, "challenge string, user_id string, target long, pred double").repartition(7)
    got = {r.user_id: (r.n_pairs, r.correlation) for r in scoring.metric_by_user(pairs, "correlation").collect()}
    assert len(got) == 3
    for user, (n, value) in got.items():
        y, p = zip(*[(r[2], r[3]) for r in rows if r[1] == user])
        assert n == 50 and value == pytest.approx(np.corrcoef(y, p)[0, 1])
    assert scoring.metric_by_user(pairs.limit(0), "correlation").count() == 0
