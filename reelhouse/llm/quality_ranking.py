"""Document quality by Bradley-Terry pairwise ranking.

A pair prefers a good document over a poor one. The chance that it does is
taken as the logistic function of the difference of two scores, each linear
in features of the text, so fitting is logistic regression on differences of
features. The cut between good and poor is a quantile of the scores of the
labelled documents: their share of poor ones.

Every labelled document counts. They are dealt into blocks, and each good one
is compared with all poor ones of its block. What a step of the fit needs is a
sum over blocks, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import add_columns, documents, in_fold, sigmoid, stored
from reelhouse.llm.text_stats import COUNTS, RATIOS, text_counts, with_text_stats

#: Labelled documents of a block, about.
BLOCK_ROWS = 4_096
#: Documents of either kind that a block has at least, on average; blocks are larger where one kind is rare.
BLOCK_KIND = 32
#: Pairs that are compared at once.
PAIRS = 1_000_000
#: The score at the cut between poor and good documents.
CUT = 0.3


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and logarithms of the counts, which have a row for each document."""
    at = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    shares = [at[count] / np.maximum(at[of], 1) for _, count, of in RATIOS]
    return np.column_stack([np.log1p(at["n_words"]), *shares, *[np.log1p(100 * s) for s in shares]])


@dataclass(frozen=True)
class Ranking:
    """Linear scores over standardised features and steps, with the cut at ``threshold``."""

    mean: np.ndarray
    spread: np.ndarray
    steps: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def basis(self, x: np.ndarray) -> np.ndarray:
        """Features, limited to 5 spreads, and how far each is above its quantiles."""
        z = np.clip((x - self.mean) / self.spread, -5, 5)
        return np.hstack([z, *[np.maximum(z - step, 0) for step in self.steps]])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.basis(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``CUT`` where the raw score is at the threshold."""
        return sigmoid(self.raw(x) - self.threshold + np.log(CUT / (1 - CUT)))


def _value_at(summed: Callable, values: Callable, low: np.ndarray, high: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For each column of ``values(x)``, from ``low`` to ``high``, the value that ``below`` rows lie under.

    Three counts over ever finer ranges tell it to a billionth of the first.
    """
    for _ in range(3):
        width = np.maximum(high - low, 1e-300) / 1000
        def places(x, good, low=low, width=width):
            at = np.clip(np.floor((values(x) - low) / width) + 1, 0, 1001).astype(int)
            return np.concatenate([np.bincount(column, minlength=1002) for column in at.T])
        under = np.cumsum(summed(places).reshape(len(low), 1002), axis=1)
        found = np.array([np.searchsorted(row, n, "right") for row, n in zip(under, below)])
        low = low + np.clip(found - 1, 0, 999) * width
        high = low + width
    return low


def _comparisons(basis: np.ndarray, good: np.ndarray, weights: np.ndarray, pairs: int) -> np.ndarray:
    """Number, gradient and curvature of the loss over all pairs of a good and a poor row."""
    better, worse = basis[good], basis[~good]
    slope, curve = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    rows = max(1, pairs // max(len(worse), 1))
    for start in range(0, len(better) if len(worse) else 0, rows):
        some = better[start:start + rows]
        p = sigmoid((worse @ weights) - (some @ weights)[:, None])
        q = p * (1 - p)
        slope += worse.T @ p.sum(0) - some.T @ p.sum(1)
        mixed = some.T @ q @ worse
        curve += (some.T * q.sum(1)) @ some + (worse.T * q.sum(0)) @ worse - mixed - mixed.T
    return np.concatenate([[len(better) * len(worse)], slope, curve.ravel()])


def fit_blocks(summed: Callable, width: int, pairs: int = PAIRS, penalty: float = 1e-3) -> Ranking:
    """Learn from blocks of features and labels by Newton steps on the pairwise logistic loss.

    ``summed(work)`` adds up the arrays ``work(x, good)`` of all blocks. With one
    kind of label only there is nothing to prefer: every document then scores
    the same, on the side of that label.
    """
    rows, right, *total = summed(lambda x, good: np.array([len(x), good.sum(), *x.sum(0)], dtype=float))
    mean = np.array(total) / max(rows, 1)
    spread = np.sqrt(summed(lambda x, good: ((x - mean) ** 2).sum(0)) / max(rows, 1))
    spread = np.where(spread > 1e-9, spread, 1.0)
    if not 0 < right < rows:
        return Ranking(mean, spread, np.zeros((4, width)), np.zeros(width * 5), -2.0 if right else 2.0)
    limits = np.full(4 * width, 5.0)
    standard = lambda x: np.tile(np.clip((x - mean) / spread, -5, 5), 4)
    steps = _value_at(summed, standard, -limits, limits, np.repeat([0.25, 0.5, 0.75, 0.9], width) * rows).reshape(4, width)
    w = np.zeros(width * 5)
    for _ in range(25):
        model = Ranking(mean, spread, steps, w)
        count, *sums = summed(lambda x, good: _comparisons(model.basis(x), good, model.weights, pairs))
        sums = np.array(sums) / max(count, 1)
        gradient = penalty * w + sums[:len(w)]
        step = np.linalg.solve(sums[len(w):].reshape(len(w), len(w)) + penalty * np.eye(len(w)), gradient)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    model = Ranking(mean, spread, steps, w)
    most = np.full(2, np.abs(w).sum() * 10.0 + 1)    # no feature or step is above 10
    # Half way between the last poor document and the first good one.
    borders = _value_at(summed, lambda x: np.tile(model.raw(x)[:, None], 2), -most, most, rows - right - np.array([1, 0]))
    return Ranking(mean, spread, steps, w, float(borders.mean()))


def fit_ranking(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> Ranking:
    """Learn from one block: each good row is compared with every poor one, ``pairs`` at once."""
    return fit_blocks(lambda work: work(x, good), x.shape[1], pairs, penalty)


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents (``labels``: doc_id, quality 0/1).

    Labels that are null or neither 0 nor 1 are left out; of an id that is
    labelled twice, the higher label counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("__label"))
    # Counts are taken before the join, so that it moves no texts.
    counted = stored(with_text_stats(docs.select("doc_id", "text")).drop("text").join(known, "doc_id"), "labelled-counts")
    rows, right = counted.agg(F.count("*"), F.coalesce(F.sum("__label"), F.lit(0))).first()
    blocks = max(1, min(rows // BLOCK_ROWS, min(right, rows - right) // BLOCK_KIND))
    columns = ["__label", *COUNTS]
    dealt = stored(counted.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
                   .agg(*[F.collect_list(c).alias(c) for c in columns]).drop("block"), "labelled-blocks")

    def summed(work):
        def add(batches):
            total = 0
            for batch in batches:
                for i in range(len(batch)):
                    label, *counts = (batch.column(c)[i].values.to_numpy() for c in columns)
                    total = total + work(features(np.column_stack(counts)), label == 1)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(float))], names=["place", "value"])

        added = dealt.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        if added.empty:
            return work(np.zeros((0, len(RATIOS) * 2 + 1)), np.zeros(0, bool))
        return added.sort_values("place")["value"].to_numpy()

    return fit_blocks(summed, len(RATIOS) * 2 + 1)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with ``score`` from 0 (poor) to 1; a column of that name is replaced.

    Only the text counts, so repeated rows stay and tie. A null text scores as an empty one.
    """
    def compute(texts):
        counts = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64)
        return [pa.array(ranking.score(features(counts.reshape(-1, len(COUNTS)))))]

    return add_columns(docs, "score double", compute, ["text"])


def run_quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is never learned from."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return score_quality(docs, learn_ranking(docs, labels)).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
