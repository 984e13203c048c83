"""Byte-level BPE encoding and decoding with a public rank file.

Most texts are encoded as they are.  A text longer than ``chunk_chars`` is
cut into overlapping chunks that separate tasks split into pre-tokens.  Two
neighbouring chunks agree from the first pre-token start that both see in
their overlap, so the text is cut there and the pieces between the cuts are
encoded on their own.  Chunks without a common start are joined again, so
the ids always equal those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import corpus_table
from touchline.llm.texts import text_groups

#: How the rank files expect a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> bytes:
    """The rank file (about 1 MB), read where the job is started and shipped to the executors."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode(
    docs: DataFrame, ranks_path: str, chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 12
) -> DataFrame:
    """doc_id and ids (array of int) of every row of ``docs`` (doc_id, text).

    A null or empty text has no ids; repeated rows each give a row; other
    columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for rows, group in text_groups(batches):
            ids = [encoder.encode_to_numpy(t.decode(), disallowed_special=()) for t in group]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            keep = [c for c in rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), lists], [*keep, "ids"])

    whole = texts.where(F.length("text") <= chunk_chars).mapInArrow(encode_groups, "doc_id long, ids array<int>")
    pieces = stitched_pieces(texts.where(F.length("text") > chunk_chars), chunk_chars, overlap_chars)
    parts = pieces.mapInArrow(encode_groups, "doc_id long, text_key string, copies long, piece long, ids array<int>")
    joined = (
        parts.groupBy("doc_id", "text_key", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc_id", F.flatten("parts.ids").alias("ids"))
    )
    return whole.unionByName(joined)


def stitched_pieces(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Long texts cut where a pre-token starts: doc_id, text_key, copies, piece, text."""

    def with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = regex.compile(SPLIT_PATTERN)
        for rows, group in text_groups(batches):
            head, tail = [], []
            for text in group:
                text = text.decode()
                # What white space becomes depends on the text after it, so no cut follows any.
                starts = [s for m in splitter.finditer(text) if (s := m.start()) and not text[s - 1].isspace()]
                head.append([s for s in starts if s < overlap_chars])
                tail.append([s - chunk_chars for s in starts if s >= chunk_chars])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(head, kind), pa.array(tail, kind)], [*rows.schema.names, "head", "tail"]
            )

    copies = texts.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    last = F.floor((F.length("text") - 1) / chunk_chars).cast("int")
    chunks = copies.select(
        "doc_id", F.sha2("text", 256).alias("text_key"), "copies", "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk")
    ).withColumn("text", F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)))
    split = chunks.repartition("doc_id", "text_key", "chunk").mapInArrow(
        with_starts,
        "doc_id long, text_key string, copies long, text string, chunk int, head array<int>, tail array<int>",
    )
    of_text = Window.partitionBy("doc_id", "text_key").orderBy("chunk")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(of_text)))
    placed = split.withColumn("cut", cut).withColumn("begin", F.lag("cut").over(of_text))
    start = F.coalesce("begin", F.lit(0))
    return (
        placed.withColumn("piece", F.count("begin").over(of_text))
        .withColumn("text", F.substring("text", start + 1, F.coalesce("cut", F.lit(0)) + chunk_chars - start))
        .groupBy("doc_id", "text_key", "copies", "piece")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "text"))).getField("text"), "").alias("text"))
    )


def decode_ids(encoder: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for, which need not be valid UTF-8 on their own."""
    return encoder.decode_bytes(ids.tolist())


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        ids = batch["ids"]
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        yield batch["doc_id"], [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and text of encoded rows; bytes that aren't UTF-8 become replacement characters."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for doc_ids, lists in _id_lists(batches):
            texts = [decode_ids(encoder, ids).decode(errors="replace") for ids in lists]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode_lists, "doc_id long, text string")


def token_digests(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and the digests of the ids and of the bytes they decode to."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        written = [str(i).encode() for i in range(encoder.max_token_value + 1)]
        for doc_ids, lists in _id_lists(batches):
            of_ids = [hashlib.sha256(b" ".join(map(written.__getitem__, ids.tolist()))).hexdigest() for ids in lists]
            of_text = [hashlib.sha256(decode_ids(encoder, ids)).hexdigest() for ids in lists]
            columns = [doc_ids, pa.array([len(ids) for ids in lists], pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(encode(corpus_table(spark, folder, "documents"), path), path)
