"""From raw documents to token ids of a training mix.

Each stage takes all that the one before kept, as written to the shared
folder, and its decisions take effect: toxic documents go, one document of
each group of near-duplicates stays, secrets are blanked out, sources are
repeated or thinned to their target weights, and what is left is encoded.

Rows are told apart by id and text, so documents that share an id, or have
none, are judged each by itself.  A null text counts as an empty document, and
extra columns are carried along.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, mixing, near_duplicates, secrets, toxicity
from touchline.llm.tables import corpus_table, text_key
from touchline.session import write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity, by the labels of the folder."""
    return toxicity.without_toxic(docs, toxicity.train(docs, corpus_table(spark, folder, "labels")))


def _matched(docs: DataFrame, rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` as a struct ``doc`` beside those of ``rows`` with the same keys; nulls are equal."""
    keyed = docs.select(F.struct("*").alias("doc"), *(key.alias(f"own_{name}") for name, key in keys.items()))
    same = reduce(Column.__and__, (F.col(f"own_{name}").eqNullSafe(F.col(name)) for name in keys))
    return keyed.join(rows, same)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group, and one of equal rows; rows without an id belong to no group and stay."""
    known = docs.where("doc_id is not null")
    kept = near_duplicates.near_duplicates(known).where("kept").select("doc_id", "text_key").distinct()
    single = _matched(known, kept, {"doc_id": F.col("doc_id"), "text_key": text_key("text")}).dropDuplicates(["doc_id", "text_key"])
    return single.select("doc.*").unionByName(docs.where("doc_id is null"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark; n_chars follows the text."""
    cleaned = secrets.without_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    keys = {"doc_id": F.col("doc_id"), "source": F.col("source"), "text_key": text_key("text")}
    repeats = mixing.mix_sources(docs).where("repeats > 0").groupBy(*keys).agg(F.max("repeats").alias("repeats"))
    copies = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return _matched(docs, repeats, keys).select("doc", copies.alias("copy")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and n_tokens of every document of the mix."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode(docs, path).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = write_and_reload(stage(spark, docs, folder), name)
    return docs
