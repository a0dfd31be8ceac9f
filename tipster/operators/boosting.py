"""Gradient-boosted trees for all challenges at once, from histograms that Spark adds up.

Features are cut into 32 bins by quantiles.  For each level of a tree the gradients of every
(node, feature, bin) are summed, and the best splits chosen from the sums.  Challenges of
moderate size, however many, are fitted side by side, each by one task.  One with more than
``MOST_ROWS`` rows is never gathered: each level is a pass over its rows, whose sums are added
up and turned into splits by tasks.  The driver sees only trees.  Each tree may use its own
random share of the features and no others.  Gradients are rounded to a fixed grid, so sums are
exact in any order and the same seed gives the same trees.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
SAMPLE = 20_000  # rows of a challenge that its bins are chosen from
GRID = float(1 << 20)
REFRESH = 20  # trees after which the rows' margins are stored anew
MOST_ROWS = 200_000  # of a challenge that one task fits alone

Block = tuple[str, np.ndarray, np.ndarray, np.ndarray]  # challenge, bins, labels, margins
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]  # allowed features, and the feature and cut of each node


@dataclass
class Forest:
    """A challenge's trees.

    ``edges`` has a row of bin limits per feature.  A tree is complete: node k splits into
    2k + 1 (bin at most ``cut``) and 2k + 2, and ``leaf`` holds its steps of the margin.
    """

    edges: np.ndarray
    start: float
    allowed: list[np.ndarray] = field(default_factory=list)  # features that each tree may use
    feature: list[np.ndarray] = field(default_factory=list)
    cut: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)

    def add(self, tree: Tree, leaf: np.ndarray) -> None:
        for held, new in zip((self.allowed, self.feature, self.cut, self.leaf), (*tree, leaf)):
            held.append(new)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, x.T)], axis=1).astype(np.uint8)

    def steps(self, bins: np.ndarray, first: int = 0) -> np.ndarray:
        """The sum of the rows' steps in all trees from ``first`` on."""
        total = np.zeros(len(bins))
        for feature, cut, leaf in zip(self.feature[first:], self.cut[first:], self.leaf[first:]):
            total += leaf[_node(bins, feature, cut) - len(cut)]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.start - self.steps(self.binned(x))))


def _node(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node below the given whole levels of splits that each row reaches."""
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for _ in range((len(cut) + 1).bit_length() - 1):
        node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
    return node


def bin_edges(train: DataFrame) -> dict[str, np.ndarray]:
    """Each challenge's bin limits per feature, from about ``SAMPLE`` of its rows chosen by a hash of the row."""
    sizes = train.groupBy("challenge").count()
    share = F.pmod(F.xxhash64("x", "y"), F.lit(1 << 30)) * F.col("count") < F.lit(SAMPLE << 30)
    cells = train.join(sizes, "challenge").where(share).select("challenge", F.posexplode("x").alias("k", "value"))
    marks = F.array(*(F.lit(i / BINS) for i in range(1, BINS)))
    found: dict[str, dict[int, list[float]]] = {}
    for r in cells.groupBy("challenge", "k").agg(F.percentile("value", marks).alias("edges")).collect():
        found.setdefault(r.challenge, {})[r.k] = r.edges
    return {g: np.array([own[k] for k in sorted(own)]) for g, own in found.items()}


@dataclass(frozen=True)
class Growth:
    """How trees grow; ``fit_boosted_trees`` explains the settings."""

    trees: int
    share: float
    depth: int
    rate: float
    penalty: float
    least: float
    seed: int

    def drawn(self, challenge: str, number: int, size: int) -> Tree:
        """A tree without splits that may use its own share of ``size`` features."""
        draw = np.random.default_rng([self.seed, number, zlib.crc32(challenge.encode())])
        allowed = np.sort(draw.choice(size, max(1, int(self.share * size)), replace=False))
        return allowed, np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def grown(self, tree: Tree, sums: np.ndarray) -> tuple[Tree, np.ndarray]:
        return _grown(tree, sums, self.rate, self.penalty, self.least)


def _packed(train: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """The rows as binned blocks, each of one challenge."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for g, part in batch.groupby("challenge", sort=False):
                bins = forests[g].binned(np.vstack(part["x"].to_numpy()))
                yield pd.DataFrame({"challenge": [g], "bins": [bins.tobytes()], "y": [part["y"].to_numpy(np.uint8).tobytes()]})

    return train.select("challenge", "x", "y").mapInPandas(pack, "challenge string, bins binary, y binary").checkpoint()


def _unpacked(bins: bytes, y: bytes) -> tuple[np.ndarray, np.ndarray]:
    labels = np.frombuffer(y, np.uint8)
    return np.frombuffer(bins, np.uint8).reshape(len(labels), -1), labels


def _histogram(bins: np.ndarray, y: np.ndarray, margin: np.ndarray, tree: Tree) -> np.ndarray:
    """Sums of gradients and their slopes per (node of the lowest level, allowed feature, bin) of a tree in growth."""
    allowed, feature, cut = tree
    p = 1 / (1 + np.exp(-margin))
    node = _node(bins, feature, cut) - len(cut)
    cells = (len(cut) + 1) * len(allowed) * BINS
    at = ((node[:, None] * len(allowed) + np.arange(len(allowed))) * BINS + bins[:, allowed]).ravel()
    return np.stack([np.bincount(at, np.repeat(np.rint(v * GRID), len(allowed)), cells) for v in (p - y, p * (1 - p))])


def _fit_alone(packed: DataFrame, forests: dict[str, Forest], growth: Growth) -> None:
    """Fit each challenge by a task of its own."""
    starts = {g: (f.start, len(f.edges)) for g, f in forests.items()}

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        g = part["challenge"].iloc[0]
        start, size = starts[g]
        bins, y = _unpacked(b"".join(part["bins"]), b"".join(part["y"]))
        margin, recent, found = np.full(len(y), start), np.zeros(len(y)), Forest(np.zeros(0), start)
        for number in range(growth.trees):
            tree = growth.drawn(g, number, size)
            for _ in range(growth.depth):
                tree, leaf = growth.grown(tree, _histogram(bins, y, margin + recent, tree))
            found.add(tree, leaf)
            recent += leaf[_node(bins, *tree[1:]) - len(tree[2])]
            if (number + 1) % REFRESH == 0:
                margin, recent = margin + recent, np.zeros(len(y))
        return pd.DataFrame({"challenge": [g], "feature": [np.stack(found.feature).tobytes()],
                             "cut": [np.stack(found.cut).tobytes()], "leaf": [np.stack(found.leaf).tobytes()]})

    schema = "challenge string, feature binary, cut binary, leaf binary"
    spread = packed.repartition(len(forests), "challenge")  # the rows are few for the work that they make
    for r in spread.groupBy("challenge").applyInPandas(fit, schema).collect() if growth.trees else ():
        splits = (np.frombuffer(held, kind).reshape(growth.trees, -1)
                  for held, kind in ((r.feature, np.int64), (r.cut, np.uint8), (r.leaf, np.float64)))
        for number, (feature, cut, leaf) in enumerate(zip(*splits)):
            allowed = growth.drawn(r.challenge, number, starts[r.challenge][1])[0]
            forests[r.challenge].add((allowed, feature, cut), leaf)


def _level(blocks: RDD, forests: dict[str, Forest], stored: int, trees: dict[str, Tree],
           growth: Growth) -> dict[str, tuple[Tree, np.ndarray]]:
    """The trees in growth with one more level of splits, and the steps of the nodes below it."""
    recent = {g: Forest(f.edges, 0, [], f.feature[stored:], f.cut[stored:], f.leaf[stored:]) for g, f in forests.items()}

    def run(part: Iterable[Block]) -> Iterator[tuple[str, np.ndarray]]:
        out: dict[str, np.ndarray] = {}
        for g, bins, y, margin in part:
            sums = _histogram(bins, y, margin + recent[g].steps(bins), trees[g])
            out[g] = out[g] + sums if g in out else sums
        yield from out.items()

    sums = blocks.mapPartitions(run).reduceByKey(np.add, min(len(forests), blocks.getNumPartitions()))
    return dict(sums.map(lambda own: (own[0], growth.grown(trees[own[0]], own[1]))).collect())


def _fit_by_passes(packed: DataFrame, forests: dict[str, Forest], growth: Growth) -> None:
    """Fit all challenges together, by one pass over the rows for each level of a tree."""
    def block(row) -> Block:
        bins, y = _unpacked(row.bins, row.y)
        return row.challenge, bins, y, np.full(len(y), starts[row.challenge])

    starts = {g: f.start for g, f in forests.items()}
    blocks, stored = packed.rdd.map(block).persist(), 0
    for number in range(growth.trees):
        growing = {g: growth.drawn(g, number, len(forest.edges)) for g, forest in forests.items()}
        for _ in range(growth.depth):
            grown = _level(blocks, forests, stored, growing, growth)
            growing = {g: tree for g, (tree, _) in grown.items()}
        for g, (tree, leaf) in grown.items():
            forests[g].add(tree, leaf)
        if (number + 1) % REFRESH == 0:
            recent = {g: Forest(f.edges, 0, [], f.feature[stored:], f.cut[stored:], f.leaf[stored:]) for g, f in forests.items()}
            moved = blocks.map(lambda b, recent=recent: (*b[:3], b[3] + recent[b[0]].steps(b[1]))).persist()
            moved.count()
            blocks.unpersist()
            blocks, stored = moved, number + 1
    blocks.unpersist()


def _grown(tree: Tree, sums: np.ndarray, rate: float, penalty: float, least: float) -> tuple[Tree, np.ndarray]:
    """The tree with one more level of splits, and the steps of the nodes below it."""
    allowed, feature, cut = tree
    grad, slope = (sums / GRID).reshape(2, len(cut) + 1, len(allowed), BINS).cumsum(3)
    all_grad, all_slope = grad[:, :1, -1:], slope[:, :1, -1:]
    worth = lambda g, h: g * g / (h + penalty)
    gain = worth(grad, slope) + worth(all_grad - grad, all_slope - slope) - worth(all_grad, all_slope)
    gain[(slope < least) | (all_slope - slope < least)] = 0
    nodes = np.arange(len(gain))
    best = gain.reshape(len(gain), -1).argmax(1)
    best = np.where(gain.reshape(len(gain), -1)[nodes, best] > 1e-9, best, BINS - 1)  # no gain: all rows go left
    k, at = best // BINS, best % BINS
    left = np.stack([grad[nodes, k, at], slope[nodes, k, at]])
    right = np.stack([all_grad[:, 0, 0], all_slope[:, 0, 0]]) - left
    both = np.stack([left, right], axis=2).reshape(2, -1)
    return ((allowed, np.append(feature, allowed[k]), np.append(cut, at.astype(np.uint8))),
            -rate * both[0] / (both[1] + penalty))


def fit_boosted_trees(train: DataFrame, trees: int = 500, share: float = 0.3, depth: int = 2, rate: float = 0.03,
                      penalty: float = 1.0, least: float = 5.0, seed: int = 11, most_rows: int = MOST_ROWS) -> dict[str, Forest]:
    """Fit ``trees`` trees per challenge on rows with challenge, ``x`` (array) and ``y`` (0 or 1).

    Each tree draws ``share`` of the features, rounded down.  ``least`` is the smallest sum of
    gradient slopes (a quarter of the rows at most) on either side of a split.  Challenges of at
    most ``most_rows`` rows are fitted by one task each, to the same trees as by passes.
    """
    edges = bin_edges(train)
    counted = {r.challenge: (r.n, r.ones) for r in train.groupBy("challenge").agg(
        F.count("*").alias("n"), F.sum("y").alias("ones")).collect()}
    forests = {g: Forest(own, float(np.log((counted[g][1] + 0.5) / (counted[g][0] - counted[g][1] + 0.5))))
               for g, own in edges.items()}
    if not forests:
        return {}
    growth, packed = Growth(trees, share, depth, rate, penalty, least, seed), _packed(train, forests)
    large = [g for g in forests if counted[g][0] > most_rows]
    is_large = F.col("challenge").isin(large)
    if len(large) < len(forests):
        _fit_alone(packed.where(~is_large), {g: f for g, f in forests.items() if g not in large}, growth)
    if large:
        _fit_by_passes(packed.where(is_large), {g: forests[g] for g in large}, growth)
    return forests


def predict_boosted_trees(forests: dict[str, Forest], score: DataFrame) -> DataFrame:
    """The rows of fitted challenges with the probability of class 1 as ``pred``."""
    shared = score.sparkSession.sparkContext.broadcast(forests)

    def column(challenge: pa.Array, x: pa.Array) -> pa.Array:
        names, out = np.array(challenge.to_pylist(), object), np.full(len(challenge), np.nan)
        rows = x.flatten().to_numpy().reshape(len(x), -1)
        for g in set(names):
            out[names == g] = shared.value[g].predict(rows[names == g])
        return pa.array(out)

    return score.where(F.col("challenge").isin(*forests)).withColumn("pred", F.arrow_udf(column, "double")("challenge", "x"))
