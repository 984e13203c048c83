"""Mixing sources to target weights by hash thresholds.

Every source gets a share of all words by its weight, at most ``max_epochs``
times its own size.  A document is repeated as often as its source's target
holds the source whole; the rest of the target is met by the documents whose
hash lies below a threshold.  The threshold is read off a histogram of words
by source and hash bucket; only the bucket on the boundary is split further.
No rows are sorted, and a smaller target takes a subset of a larger one's
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import corpus_table, text_key
from touchline.llm.texts import text_groups, words
from touchline.session import write_and_reload

#: Hash buckets of a histogram; the bucket on the boundary is split into as many again.
BUCKETS = 1 << 10
#: Parts that a source's documents are dealt to when they meet its thresholds, so that a large source isn't one task's work.
SOURCE_PARTS = 64


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, text_key and size (words of the text; 0 for a null or empty one) of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in text_groups(batches):
            sizes = pa.array([sum(map(len, words(t))) for t in group], pa.int64())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["source"], rows["text_key"], sizes], ["doc_id", "source", "text_key", "size"])

    keyed = docs.select("doc_id", "source", text_key("text").alias("text_key"), "text")
    return keyed.mapInArrow(count, "doc_id long, source string, text_key long, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """source, source_size and target of every source.

    Sources in the order of their names, null last, get the weights in turn.
    The words that a source can't take within ``max_epochs`` go to the others
    by weight, until no source is above its limit.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")).cast("double")
    sources, sums = write_and_reload(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight),
        "source-sizes",
        [F.sum("source_size").alias("words"), F.sum("weight").alias("weight")],
    )
    limit = F.col("source_size") * F.lit(float(max_epochs))
    if not sums["words"]:
        return sources.select("source", "source_size", F.lit(0.0).alias("target"))
    per_weight, before = sums["words"] / sums["weight"], None
    while per_weight != before:
        above = limit <= F.col("weight") * per_weight
        full = sources.agg(F.sum(F.when(above, limit)).alias("words"), F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        before = per_weight
        if full["weight"]:
            per_weight = (sums["words"] - (full["words"] or 0)) / full["weight"]
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * per_weight).alias("target"))


def _level(hashed: Column, level: int) -> Column:
    """The bucket of a hash at a level: each level reads the next bits."""
    return F.shiftrightunsigned(hashed, 54 - 10 * level).bitwiseAND(BUCKETS - 1).cast("int")


def _boundary(words_by_bucket: DataFrame, wanted: Column) -> DataFrame:
    """Each source's bucket in which the running sum reaches ``wanted``: source, wanted, bucket, below, inside."""
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        words_by_bucket.withColumn("wanted", wanted)
        .withColumn("below", F.coalesce(F.sum("inside").over(running), F.lit(0)))
        .where((F.col("below") < F.col("wanted")) & (F.col("below") + F.col("inside") >= F.col("wanted")))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> DataFrame:
    """How often the mix repeats every row of ``docs`` (doc_id, source, text).

    Returns doc_id, size, source_size, target, repeats, taken (size times
    repeats), source and text_key.  The hash covers doc_id, source and text, so
    reruns agree and equal rows are treated alike; a null source is a source of
    its own.
    """
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text_key", "source")
    sizes, _ = write_and_reload(document_sizes(docs).withColumn("hashed", hashed), "document-sizes")
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = source_targets(sizes, weights, max_epochs).withColumn("whole", F.floor(share).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    first = sizes.groupBy("source", _level(F.col("hashed"), 0).alias("bucket")).agg(F.sum("size").alias("inside"))
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    coarse = _boundary(
        first.alias("a").join(targets.alias("b"), same_source).select("a.*", "b.rest"), F.col("rest")
    ).select("source", F.col("bucket").alias("edge"), (F.col("wanted") - F.col("below")).alias("rest"))
    on_edge = (
        sizes.alias("a")
        .join(coarse.alias("b"), same_source & (_level(F.col("a.hashed"), 0) == F.col("b.edge")))
        .groupBy("a.source", "b.edge", "b.rest", _level(F.col("a.hashed"), 1).alias("bucket"))
        .agg(F.sum("a.size").alias("inside"))
    )
    # The last bucket is taken if that comes nearer to the target than leaving it.
    fine = _boundary(on_edge, F.col("rest")).select(
        "source", "edge",
        (F.col("bucket") + (2 * (F.col("wanted") - F.col("below")) >= F.col("inside")).cast("int")).alias("fine_edge"),
    )
    plan = targets.alias("a").join(fine.alias("b"), same_source, "left").select(
        "a.source", "a.source_size", "a.target", "a.whole", "b.edge", "b.fine_edge"
    )
    coarse_of, fine_of = _level(F.col("a.hashed"), 0), _level(F.col("a.hashed"), 1)
    below = (coarse_of < F.col("edge")) | ((coarse_of == F.col("edge")) & (fine_of < F.col("fine_edge")))
    repeats = F.col("whole") + F.coalesce(below, F.lit(False)).cast("int")
    parts = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    dealt = sizes.withColumn("part", F.pmod("hashed", F.lit(SOURCE_PARTS)).cast("int"))
    return (
        dealt.alias("a").join(parts.alias("b"), same_source & (F.col("a.part") == F.col("b.part")))
        .select("a.doc_id", "a.source", "a.text_key", "a.size", "b.source_size", "b.target", repeats.alias("repeats"))
        .withColumn("taken", F.col("size") * F.col("repeats")).select("doc_id", "size", "source_size", "target", "repeats", "taken", "source", "text_key")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents with weights 5, 2, 1 and at most three epochs."""
    return mix_sources(corpus_table(spark, folder, "documents"))
