"""Toxic text by learning from confirmed examples and unlabelled text.

Most text has no label, and some of it is toxic. The risk of a classifier on
clean text is therefore estimated as its risk on unlabelled text less the
part that toxic text has in it (the class prior), and kept from falling below
zero, which would reward memorising the examples (non-negative
positive-unlabelled learning). The classifier is linear over the words of a
text and the beginnings of its words, which stand for inflected forms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import (add_columns, documents, hash_sample, in_fold, labelled_sample,
                                   sigmoid, stored)

#: Toxic examples, other labelled texts and unlabelled texts to learn from, at most (about).
SAMPLE_ROWS = 5_000
#: Words and beginnings that the classifier weighs.
FEATURES = 1_500
#: Code points of the beginnings of words.
STEMS = (5, 7)
#: The score from which a text counts as toxic.
CUT = 0.3

_SPLIT = str.maketrans({c: " " for c in range(0x80) if not chr(c).isalnum()})


def terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and with a ``*`` the beginnings of longer ones.

    A beginning that several words share also counts with ``**``.
    """
    words = (text or "").lower().translate(_SPLIT).split()
    once, again = set(words), set()
    for size in STEMS:
        begun = Counter([w[:size] for w in words if len(w) > size])
        again.update([b + "*" for b in begun])
        again.update([b + "**" for b, n in begun.items() if n > 1])
    return once | again


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights
        return float(sigmoid(self.bias + sum(known[t] for t in terms(text) if t in known)))


def choose_terms(samples: DataFrame, most: int = FEATURES) -> list[str]:
    """The terms that toxic samples (text, is_toxic) have most clearly more often than others.

    Counted by Spark, since texts have far more terms than the model keeps.
    """
    def count(batches):
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found = sorted(terms(text.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array([int(toxic.as_py())] * len(found), pa.int64())],
                    names=["term", "toxic"])

    sizes = {r.is_toxic: r["count"] for r in samples.groupBy("is_toxic").count().collect()}
    n, m = sizes.get(True, 1), sizes.get(False, 1)
    p, q = F.col("a") / n, F.col("b") / m
    spread = F.sqrt((p * (1 - p) + 1 / n) / n + (q * (1 - q) + 1 / m) / m)
    return [r.term for r in samples.select("text", "is_toxic").mapInArrow(count, "term string, toxic long")
            .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
            .where("a > 1").withColumn("contrast", (p - q) / spread).where("contrast > 2")
            .orderBy(F.desc("contrast"), "term").limit(most).collect()]


def fit_nonnegative(toxic: np.ndarray, unlabelled: np.ndarray, toxic_share: np.ndarray, share: np.ndarray,
                    prior: float, penalty: float = 1e-3, rounds: int = 600,
                    rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, with the logistic loss.

    ``toxic_share`` and ``share`` are the parts that the rows of ``toxic`` and
    of ``unlabelled`` have in their risks; each adds up to 1.

    The risk is ``prior * R(toxic as toxic) + max(0, R(unlabelled as clean) -
    prior * R(toxic as clean))``. While the second part is below zero, its
    gradient is followed upwards.
    """
    w, b = np.zeros(toxic.shape[1], dtype=np.float32), -2.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for k in range(1, rounds + 1):
        p, u = toxic @ w + b, unlabelled @ w + b
        clean = share @ np.logaddexp(0, u) - prior * (toxic_share @ np.logaddexp(0, p))
        sp, su = ((sigmoid(x) * part).astype(np.float32) for x, part in ((p, toxic_share), (u, share)))
        up = np.append(toxic.T @ (sp - toxic_share), (sp - toxic_share).sum()) * prior
        down = np.append(unlabelled.T @ su - prior * (toxic.T @ sp), su.sum() - prior * sp.sum())
        slope = (up + down if clean >= 0 else -down) + np.append(penalty * w, 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        step = rate * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.999**k)) + 1e-8)
        w, b = w - step[:-1].astype(np.float32), b - step[-1]
    return w, float(b)


def highest_clean(scores: np.ndarray, share: np.ndarray, prior: float) -> float:
    """The highest of ``scores`` that is clean if the top ``prior`` of all rows is toxic.

    ``share`` is the part of the rows that each score stands for. Rows of one
    score, copies or not, stay together: at the border they go where most of
    them lie.
    """
    order = np.argsort(-scores, kind="stable")
    ranked = scores[order]
    first = np.flatnonzero(np.append(True, ranked[:-1] - ranked[1:] > 1e-5))    # more than rounding
    parts = np.add.reduceat(share[order].astype(float), first)
    middle = np.cumsum(parts) - parts / 2
    return float(ranked[first[min(int(np.searchsorted(middle, prior, side="right")), len(first) - 1)]])


def fit_toxicity(samples: DataFrame, prior: float) -> ToxicityModel:
    """Learn from ``samples`` (text, is_toxic), where those that are not toxic are unlabelled.

    ``prior`` is the share of toxic rows, copies included. Each text is
    therefore kept once, but with the weight of all its copies. Terms are
    chosen by distinct texts. Without toxic examples nothing is toxic.
    """
    samples = stored(samples.groupBy("text", "is_toxic").agg(F.count("*").alias("copies")), "toxicity-samples")
    chosen = {t: i for i, t in enumerate(choose_terms(samples))}

    def present(texts):
        return [pa.array([[chosen[t] for t in terms(x.as_py()) if t in chosen] for x in texts],
                         pa.list_(pa.int32()))]

    rows = add_columns(samples, "present array<int>", present, ["text"]).select(
        "is_toxic", "copies", "present").collect()
    def matrix(of_toxic):
        own = [r for r in rows if r.is_toxic == of_toxic]
        x = np.zeros((len(own), len(chosen)), dtype=np.float32)
        for i, r in enumerate(own):
            x[i, r.present] = 1
        copies = np.array([r.copies for r in own], dtype=np.float32)
        return x, copies / max(copies.sum(), 1)
    (toxic, toxic_share), (rest, share) = matrix(True), matrix(False)
    if not len(toxic) or not len(rest):
        return ToxicityModel({}, -5.0)
    w, bias = fit_nonnegative(toxic, rest, toxic_share, share, prior)
    limit = highest_clean(rest @ w, share, prior)
    bias = min(bias, float(np.log(CUT / (1 - CUT)) - limit - 1e-6))
    return ToxicityModel(dict(zip(chosen, w.tolist())), bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` confirmed toxic documents and ``rows`` others, labels unseen, at most.

    ``labels`` (doc_id, toxic 0/1) also give the class prior, their share of
    toxic documents.
    """
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    texts = docs.select("doc_id", "text")
    toxic = labelled_sample(texts, labels.where("toxic = 1"), "toxic", rows)
    rest = hash_sample(texts, "doc_id", rows)
    return fit_toxicity(toxic.select("text", F.lit(True).alias("is_toxic"))
                        .unionByName(rest.select("text", F.lit(False).alias("is_toxic"))),
                        min(max(share, 0.001), 0.9))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 (clean) to 1; a column of that name is replaced.

    Only the text counts, so repeated rows stay and tie. A null text scores as an empty one.
    """
    def compute(texts):
        return [pa.array([model.score(t.as_py()) for t in texts], pa.float64())]

    return add_columns(docs, "score double", compute, ["text"])


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is never learned from."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(docs.where(~in_fold("doc_id", 4, 2)), labels.where(~in_fold("doc_id", 4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
