"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models of character sequences are counted, one on toxic texts and one on
ordinary ones, so an insult is known in inflections that no labelled text
has.  A sequence that a class has seldom seen falls back to counts shared by
both classes, and from there to how many different characters precede its
end, so rare writing speaks for neither class.

Evidence is the difference of the two log-likelihoods over a short window, as
long as an expression.  What the windows have above a few thresholds, over the
length of the text, is turned into a probability by a logistic curve that is
fitted on labelled texts which the counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import corpus_table
from touchline.llm.texts import text_groups, words

#: Bytes in a sequence; the last is predicted from the others.
ORDER = 4
#: Sequences whose summed evidence counts as one expression, and the evidence (in nats) that it must exceed.
WINDOW, THRESHOLDS = 9, (2.0, 5.0)
#: The most labelled texts of each class that are learnt from, which also bounds the number of sequences.
PER_CLASS = 6_000


def sequences(text: bytes) -> Iterator[np.ndarray]:
    """The text's runs of four bytes as integers; A-Z count as a-z, white space as one blank."""
    for part in words(text.lower()):
        b = np.frombuffer(b"   " + b" ".join(part) + b" ", np.uint8).astype(np.uint32)
        yield (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys; the keys ascend, and one that isn't there has the last value."""
    place = np.searchsorted(keys, wanted)
    return values[np.where(keys[np.minimum(place, len(keys) - 1)] == wanted, place, len(keys))]


@dataclass
class Model:
    """Log-likelihood ratios of byte sequences, and the weights of the logistic curve.

    ``known`` holds the ratio of each of the ``sequences`` met in training and
    ``unknown`` that of any other sequence after the same three bytes, for each
    of the ``contexts``; both end with the value for what isn't listed.
    """

    sequences: np.ndarray
    known: np.ndarray
    contexts: np.ndarray
    unknown: np.ndarray
    curve: np.ndarray

    def features(self, text: bytes) -> np.ndarray:
        """A constant, the mean excess of the windows over each threshold, and the mean ratio."""
        total, length = np.zeros(len(THRESHOLDS) + 1), 0
        for found in sequences(text):
            different, place = np.unique(found, return_inverse=True)
            ratio = _find(self.sequences, self.known, different)
            missing = np.flatnonzero(np.isnan(ratio))
            ratio[missing] = _find(self.contexts, self.unknown, different[missing] >> 8)
            ratio = ratio[place]
            run = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
            windows = run[WINDOW:] - run[:-WINDOW]
            total += [*(np.maximum(windows - t, 0).sum() for t in THRESHOLDS), run[-1]]
            length += len(found)
        return np.concatenate([[1.0], 100 * total / max(length, 1)])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.curve, -30, 30))))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """toxic, fit and text of at most ``per_class`` texts of each class, chosen by hash; fit ones set the curve."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id", F.lit(5))
    chosen = [known.where(F.col("toxic") == c).orderBy(mixed, "doc_id").limit(per_class) for c in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    fit = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(4)) == 0
    return docs.select("doc_id", "text").join(few, "doc_id").select(F.col("toxic").cast("int").alias("toxic"), fit.alias("fit"), "text")


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_groups(batches):
        classes = rows["toxic"].to_pylist()
        for toxic in sorted(set(classes)):
            of_class = [s for t, c in zip(texts, classes, strict=True) if c == toxic for s in sequences(t)]
            if of_class:
                found, n = np.unique(np.concatenate(of_class), return_counts=True)
                columns = [pa.array(np.full(len(found), toxic, np.int32)), pa.array(found.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "sequence", "n"])


def _discounted(n: np.ndarray, group: np.ndarray, fallback: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney estimates of each sequence after its context, and the weight each context leaves to the fallback."""
    once, twice = (n == 1).sum(), (n == 2).sum()
    cut = once / (once + 2 * twice) if once else 0.5
    total = np.bincount(group, n)
    left = np.where(total > 0, np.bincount(group, np.minimum(n, cut)) / np.maximum(total, 1), 1)
    return np.maximum(n - cut, 0) / np.maximum(total, 1)[group] + left[group] * fallback, left


def ratios(sequence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The tables of a model from each sequence's count in ordinary and in toxic texts; the sequences ascend."""
    if not len(sequence) or not counts.sum(axis=0).all():
        nothing = np.zeros(1, np.uint32)
        return nothing, np.full(2, np.nan, np.float32), nothing, np.zeros(2, np.float32)
    contexts, context = np.unique(sequence >> 8, return_inverse=True)
    endings, ending = np.unique(sequence & 0xFFFFFF, return_inverse=True)
    shorter = np.unique(endings >> 8, return_inverse=True)[1]
    kinds = np.bincount(ending).astype(float)
    continued = ((kinds + 0.1) / (np.bincount(shorter, kinds) + 0.1 * 256)[shorter])[ending]
    share = counts.sum() / 2 / counts.sum(axis=0)
    shared, _ = _discounted(counts @ share, context, continued)
    by_class = [_discounted(counts[:, c], context, shared) for c in (0, 1)]
    known, unknown = (np.log(by_class[1][i] / by_class[0][i]).astype(np.float32) for i in (0, 1))
    return sequence.astype(np.uint32), np.append(known, np.float32(np.nan)), contexts.astype(np.uint32), np.append(unknown, np.float32(0))


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text) that they name.

    At most ``per_class`` texts of each class are used, which bounds what comes
    to the driver.  Without labelled texts
    of both classes every text scores near zero.
    """
    sample = labelled_sample(docs, labels, per_class).persist()
    by_class = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    counts = (
        sample.where("not fit").mapInArrow(_count_sequences, "toxic int, sequence long, n long")
        .groupBy("sequence").agg(*by_class).toArrow().sort_by("sequence")
    )
    tables = ratios(counts["sequence"].to_numpy(), np.stack([counts[f"n{c}"].to_numpy() for c in (0, 1)], axis=1).astype(float))
    model = Model(*tables, np.array([-30.0] + [0.0] * (len(THRESHOLDS) + 1)))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            found = [shipped.value.features(t).tolist() for t in texts]
            yield pa.RecordBatch.from_arrays([rows["toxic"], pa.array(found, pa.list_(pa.float64()))], ["toxic", "x"])

    fit = sample.where("fit").mapInArrow(evidence, "toxic int, x array<double>").toPandas()
    sample.unpersist()
    if fit["toxic"].nunique() == 2:
        model.curve = logistic(np.stack(fit["x"].to_list()), fit["toxic"].to_numpy(float))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first column is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [ridge] * (len(w) - 1)) + 1e-9 * np.eye(len(w))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text); null texts count as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            scores = pa.array([shipped.value.score(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and the decision at one half."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            yield rows.filter(pa.array([shipped.value.score(t) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(drop, docs.schema)
