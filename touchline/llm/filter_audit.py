"""What each filter removes in every order in which a set of filters can run.

A document is described by the set of filters that it fails, as the bits of a
mask.  An order of the filters is described by each filter's position in it.
A document leaves at the first failing filter, so the step at which a mask
leaves is the minimum, over the filters, of the position plus 0 for a failing
filter and infinity for a passed one: a matrix product with minimum in place
of the sum and plus in place of the product.  It is computed once for all
masks and orders.  The corpus is only counted, by part and mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.quality import byte_counts, character_classes
from touchline.llm.tables import corpus_table
from touchline.llm.texts import text_groups, words

#: A: few words. B: few different words. C: many capital letters. D: symbols. E: a copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS, SYMBOLS = 50, 65, 5, b"#$%&*|"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@dataclass
class Orders:
    """For every mask (a bit for each filter), order and step: does the document leave there, and had it left before?"""

    names: list[str]
    filters: np.ndarray
    removed: np.ndarray
    redundant: np.ndarray


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter at each step of each order, and the step at which each mask leaves (``n_filters``: never)."""
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1
    cost = np.where(fails, 0, n_filters)
    return orders, np.minimum((cost[:, None, :] + positions[None]).min(axis=2), n_filters)


def all_orders(names: str) -> Orders:
    orders, leaves = removal_steps(len(names))
    steps = np.arange(len(names))
    fails = ((np.arange(1 << len(names))[:, None, None] >> orders) & 1).astype(bool)
    written = ["".join(names[f] for f in order) for order in orders]
    return Orders(written, orders, (leaves[:, :, None] == steps).astype(np.int64), (fails & (leaves[:, :, None] < steps)).astype(np.int64))


def failed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source, empty for none), fails (bits of A to D) and text_key of every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            fails = []
            for text in texts:
                n, different, counts = 0, set(), byte_counts(text)
                for part in words(text):
                    n += len(part)
                    different.update(part)
                capitals, characters = int(counts[65:91].sum()), int(character_classes(counts).sum())
                failed = (n < LEAST_WORDS, 100 * len(different) < LEAST_DIFFERENT * n, 100 * capitals > MOST_CAPITALS * characters, counts[list(SYMBOLS)].any())
                fails.append(sum(1 << i for i, x in enumerate(failed) if x))
            columns = [rows["doc_id"], rows["part"], pa.array(fails, pa.int32()), pa.array([xxh3_128_digest(t) for t in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "fails", "text_key"])

    part = F.coalesce("source", F.lit("")).alias("part")
    return docs.select("doc_id", part, "text").mapInArrow(measure, "doc_id long, part string, fails int, text_key binary")


def mask_counts(failed: DataFrame, labels: DataFrame, copy_bit: int = 1 << FILTERS.index("E")) -> DataFrame:
    """part, mask, n, good and toxic: documents by part and failed filters, and how many of them bear each label.

    The first document of each text, by doc_id, passes the filter against
    copies; so do rows without an id.  Copies are counted together before any
    text is looked up, so a text with very many copies is a few rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    by_id = failed.join(marks, "doc_id", "left").groupBy("doc_id", "part", "fails", "text_key", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_id").isNotNull()
    copies = by_id.groupBy("part", "fails", "text_key", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("without_id"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
    )
    firsts = copies.groupBy("text_key").agg(F.min("first.doc_id").alias("first_id"))
    own = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("fails").alias("mask"), own.alias("n")), F.struct((F.col("fails") + copy_bit).alias("mask"), (F.col("n") - own).alias("n"))
    )
    return (
        copies.join(firsts, "text_key").select("part", "good", "toxic", F.inline(sides)).groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c) == 1, F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))
    )


def audit(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """What each step of each order does to every part of ``counts`` (part, mask, n, good, toxic).

    Returns part, filter_order, step and the columns ``COUNTS``; a part has a
    row for each step of each order, also where nothing happens.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = all_orders(names)
        n_orders, n_filters = orders.filters.shape
        only = 1 << orders.filters
        over = lambda weight, table: np.tensordot(weight, table, 1)
        for batch in batches:
            for part, masks in zip(batch["part"].to_pylist(), batch["masks"].to_pylist(), strict=True):
                n, good, toxic = np.zeros((3, 1 << n_filters), np.int64)
                for x in masks:
                    n[x["mask"]], good[x["mask"]], toxic[x["mask"]] = x["n"], x["good"], x["toxic"]
                removed = over(n, orders.removed)
                by_filter = np.zeros(n_filters, np.int64)
                np.add.at(by_filter, orders.filters, removed)
                found = [
                    n.sum() - np.cumsum(removed, axis=1), removed, over(n, orders.redundant), n[only],
                    over(good, orders.removed), over(toxic, orders.removed), by_filter[orders.filters],
                ]
                place = [pa.array([part] * removed.size), pa.array(np.repeat(orders.names, n_filters).tolist())]
                step = pa.array(np.tile(np.arange(1, n_filters + 1, dtype=np.int32), n_orders))
                yield pa.RecordBatch.from_arrays([*place, step, *(pa.array(x.ravel()) for x in found)], ["part", "filter_order", "step", *COUNTS])

    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return by_part.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five filters over the documents of each source, with the labels of the folder."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    return audit(mask_counts(failed_texts(docs), labels))
