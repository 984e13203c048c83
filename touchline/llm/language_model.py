"""Katz backoff language model of words, and the log-probability of texts under it.

Counts of words and of pairs of neighbouring words are discounted by
Good-Turing estimates.  What the pairs after a word leave of its probability
is spread over all other words in proportion to their own chance, with a
weight that makes the sum exactly one.  Every pair that was seen, even once,
has an estimate of its own.

With A(x) = log P(x) + log backoff(x), a text's score is the sum of A over its
words plus, for each pair with an estimate, what the pair's probability
differs from its backoff.  Words and pairs can thus be looked up one by one.
The most frequent of each are shipped to all tasks (up to a fixed number); the rest
are asked for in the model's tables, task by task and packed, and come back as
sums for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import corpus_table
from touchline.llm.texts import pair_hashes, text_groups, word_hashes
from touchline.session import work_dir

#: Counts up to this are discounted; larger ones are trusted.
TRUSTED = 5
#: Words and pairs that every task gets, at most.
SHIPPED_WORDS, SHIPPED_PAIRS = 1 << 18, 1 << 19
#: Tokens that a task counts before it passes them on.
HELD_TOKENS = 3_000_000
#: Terms of the model that a task packs together.
HELD_TERMS = 2_000_000
#: The end of a text, which also stands before its first word.
END = np.uint64(0)
#: The setting by which Spark removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUMS = ["n_tokens", "n_known", "base_score", "score"]
#: Parts of the pairs after one word, so that a very common word doesn't meet in one task.
SPLITS = np.uint64(8)


def text_tokens(text: bytes) -> np.ndarray:
    """The end mark, the text's words, and the end mark again: each pair of neighbours is a token after its history."""
    words = word_hashes(text) >> np.uint64(16)
    return np.concatenate([[END], np.maximum(words, np.uint64(1)), [END]])


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _sums(row: np.ndarray, doc_id: pa.Array, *sums: np.ndarray) -> pa.RecordBatch:
    """What is known of some texts so far: their numbers, ids, and the sums named in ``SUMS``."""
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    columns = [pa.array(np.asarray(x).astype(k.to_pandas_dtype())) for x, k in zip(sums, kinds, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(row), doc_id, *columns], ["row", "doc_id", *SUMS])


def _deal(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """The rows of each part as one compressed block."""
    order = np.argsort(part, kind="stable")
    ends = np.flatnonzero(np.diff(part[order])) + 1
    table = pa.record_batch({name: pa.array(c[order]) for name, c in columns.items()})
    for start, end in zip([0, *ends], [*ends, len(order)], strict=True):
        if end > start:
            yield int(part[order[start]]), _packed(table.slice(start, end - start))


def _blocks(table: pa.Table, column: str = "data") -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in table[column].to_pylist()])


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Counts over all ``docs`` (text): kind (0 word, 1 pair), before (of a word: the word itself), word and n."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        before, word = np.concatenate([t[:-1] for t in held]), np.concatenate([t[1:] for t in held])
        words, n = np.unique(word, return_counts=True)
        rows = [(0, *x) for x in _deal((words % np.uint64(parts)).astype(np.int64), {"word": words, "n": n.astype(np.int32)})]
        _, first, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
        order = np.argsort(before[first], kind="stable")
        before, word, n = before[first][order], word[first][order], n[order].astype(np.int32)
        part = (before // SPLITS + word % SPLITS) % np.uint64(parts)
        rows += [(1, *x) for x in _deal(part.astype(np.int64), {"before": before, "word": word, "n": n})]
        kind, part, data = zip(*rows)
        return pa.record_batch({"kind": pa.array(kind, pa.int32()), "part": pa.array(part, pa.int32()), "data": pa.array(data, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for _, texts in text_groups(batches):
            for text in texts:
                held.append(text_tokens(text))
                tokens += len(held[-1])
            if tokens > HELD_TOKENS:
                yield flush(held)
                held, tokens = [], 0
        if held:
            yield flush(held)

    def add_up(table: pa.Table) -> pa.Table:
        kind, found = table["kind"][0].as_py(), _blocks(table)
        word, n = found["word"].to_numpy(), found["n"].to_numpy()
        before = found["before"].to_numpy() if kind else word
        _, first, group = np.unique(_pair_keys(before, word) if kind else word, return_index=True, return_inverse=True)
        before, word, n = before[first], word[first], np.bincount(group, n)
        order = np.argsort(before, kind="stable")  # equal neighbours take little room in the table
        columns = [np.full(len(order), kind), before[order], word[order], n[order]]
        return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(["kind", "before", "word", "n"], columns, strict=True)})

    packed = docs.select("text").mapInArrow(count, "kind int, part int, data binary")
    return packed.groupBy("kind", "part").applyInArrow(add_up, "kind long, before long, word long, n long")


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return pair_hashes(np.stack([before, word], axis=1).ravel())[::2]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of before, word, n and value with the pair's key in the place of both words."""
    for rows in batches:
        if rows.num_rows:
            before, word = (rows[c].to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.record_batch({"key": pa.array(_pair_keys(before, word).view(np.int64)), "n": rows["n"], "value": rows["value"]})


def good_turing(seen: dict[int, int]) -> list[float]:
    """The share that counts of 1 to ``TRUSTED`` keep, from how many items were seen so often."""
    n = [0, *(seen.get(r, 0) for r in range(1, TRUSTED + 2))]
    if all(n[1:]):
        common = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if common != 1 else 0 for r in range(1, TRUSTED + 1)]
        if all(0 < k < 1 for k in kept):
            return kept
    return [(r - 0.5) / r for r in range(1, TRUSTED + 1)]  # too few items for stable estimates


def least_shipped(seen: dict[int, int], limit: int) -> int:
    """The lowest count that no more than ``limit`` items reach, from how many items were seen so often."""
    least, items = max(seen, default=0) + 1, 0
    for n in sorted(seen, reverse=True):
        items += seen[n]
        if items > limit:
            break
        least = n
    return least


def _with_words(pairs: DataFrame, column: str, words: DataFrame, least: int) -> DataFrame:
    """Each pair with the columns of the word that ``column`` holds; pairs of unlisted words are left out.

    Most pairs have a frequent word, seen ``least`` times or more, which a
    broadcast of bounded size adds, so only pairs of rarer words are shuffled.
    """
    values = [c for c in words.columns if c != "word"]
    frequent = words.where(F.col("seen") >= least).withColumnRenamed("word", column)
    met = pairs.join(F.broadcast(frequent), column)
    others = pairs.join(F.broadcast(frequent.select(column)), column, "left_anti")
    columns = [*pairs.columns, *values]
    return met.select(columns).unionByName(
        others.join(words.where(F.col("seen") < least).withColumnRenamed("word", column), column).select(columns)
    )


@contextmanager
def _passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in the block when it ends; none of them may run twice."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The rows written densely to a new folder and read back, and that folder."""
    path = work_dir(df.sparkSession, name)
    with _passing_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path), path


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`_write` made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass
class Katz:
    """The model's tables and totals.

    ``terms`` has kind (0 word, 1 pair), key, n, value (A of a word, the
    difference of a pair) and base (of words, the smoothed log-frequency).
    ``shipped`` has the n from which words and pairs go to all tasks.
    """

    terms: DataFrame
    tokens: int
    unknown: float
    unknown_base: float
    shipped: tuple[int, int] = (1, 1)


def train(docs: DataFrame) -> Katz:
    """Learn from the texts of ``docs``; null ones count as empty, repeated rows count each."""
    spark = docs.sparkSession
    counts, counts_folder = _write(ngram_counts(docs), "ngram-counts")
    words, pairs = counts.where("kind = 0").select("word", "n"), counts.where("kind = 1")
    seen: tuple[dict[int, int], dict[int, int]] = ({}, {})
    for kind, n, items in counts.groupBy("kind", "n").count().collect():
        seen[kind][n] = items
    tokens, kinds = sum(n * items for n, items in seen[0].items()), sum(seen[0].values())
    shipped = least_shipped(seen[0], SHIPPED_WORDS), least_shipped(seen[1], SHIPPED_PAIRS)
    if not tokens:
        empty = spark.createDataFrame([], "kind long, key long, n long, value double, base double")
        return Katz(empty, 0, 0.0, 0.0)
    kept, kept_pairs = map(good_turing, seen)

    def discounted(kept: list[float]) -> Column:
        return F.col("n") * F.when(F.col("n") <= TRUSTED, F.get(F.array(*map(F.lit, kept)), (F.col("n") - 1).cast("int"))).otherwise(1.0)

    chance = discounted(kept) / tokens
    left = sum(n * items * (1 - kept[n - 1]) for n, items in seen[0].items() if n <= TRUSTED) / tokens
    if left <= 1e-12:  # no word is rare: leave half a count for unknown ones
        left = 0.5 / (tokens + 0.5)
        chance = chance * (1 - left)
    chances = words.select("word", F.col("n").alias("seen"), chance.alias("chance"))
    known_pairs = _with_words(pairs.select("before", "word", "n"), "word", chances, shipped[0]).drop("seen").withColumn("mass", discounted(kept_pairs))
    after = known_pairs.groupBy("before").agg(F.sum("mass").alias("mass"), F.sum("chance").alias("covered"))
    backoff = (1 - F.coalesce("mass", F.lit(0.0)) / (F.col("seen") + 0.5)) / (1 - F.coalesce("covered", F.lit(0.0)))
    histories, histories_folder = _write(
        chances.join(after.withColumnRenamed("before", "word"), "word", "left").withColumn("backoff", backoff), "word-histories"
    )
    base = F.log10((F.col("seen") + 0.5) / (tokens + 0.5 * (kinds + 1)))
    of_words = histories.select(
        F.lit(0).alias("kind"), F.col("word").alias("key"), F.col("seen").alias("n"),
        (F.log10("chance") + F.log10("backoff")).alias("value"), base.alias("base"),
    )
    difference = F.log10(F.col("mass") / (F.col("seen") + 0.5)) - F.log10("backoff") - F.log10("chance")
    of_pairs = (
        _with_words(known_pairs, "before", histories.select("word", "seen", "backoff"), shipped[0])
        .select("before", "word", "n", difference.cast("float").cast("double").alias("value"))  # rounded, it takes half the room
        .mapInArrow(_with_keys, "key long, n long, value double")
        .select(F.lit(1).alias("kind"), "key", "n", "value", F.lit(0.0).alias("base"))
    )
    terms, _ = _write(of_words.unionByName(of_pairs), "katz-terms")
    for folder in (counts_folder, histories_folder):
        _remove(spark, folder)
    return Katz(terms, tokens, float(np.log10(left / (kinds + 1))), float(np.log10(0.5 / (tokens + 0.5 * (kinds + 1)))), shipped)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys among sorted ones, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def score(docs: DataFrame, model: Katz) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``docs`` (doc_id, text).

    A null or empty text has one token, its end.  Scores are log10
    probabilities: of single words with half a count added, and of the model.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def frequent(kind: int) -> tuple[np.ndarray, np.ndarray]:
        often = (F.col("kind") == kind) & (F.col("n") >= model.shipped[kind])
        rows = model.terms.where(often).select("key", "value", "base").toArrow().sort_by("key")
        return rows["key"].to_numpy(), np.stack([rows["value"].to_numpy(), rows["base"].to_numpy()], axis=1)

    shipped = spark.sparkContext.broadcast((frequent(0), frequent(1)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (word_keys, word_values), (pair_keys, pair_values) = shipped.value
        for rows, texts in text_groups(batches):
            tokens = [text_tokens(t) for t in texts]
            sizes = np.array([len(t) - 1 for t in tokens])
            of_text = np.repeat(np.arange(len(texts)), sizes)
            before, word = np.concatenate([t[:-1] for t in tokens]), np.concatenate([t[1:] for t in tokens])
            keys, word = _pair_keys(before, word).view(np.int64), word.view(np.int64)
            at, there = _lookup(word_keys, word)
            value = np.where(there[:, None], word_values[at] if len(word_keys) else np.zeros(2), 0.0)
            pair_at, pair_there = _lookup(pair_keys, keys)
            extra = np.where(pair_there, pair_values[pair_at, 0] if len(pair_keys) else 0.0, 0.0)
            total = lambda x: np.bincount(of_text, x, minlength=len(texts))
            number = rows["row"].to_numpy()
            found = _sums(number, rows["doc_id"], sizes, total(there), total(value[:, 1]), total(value[:, 0] + extra))
            open_words, open_pairs = np.flatnonzero(~there), np.flatnonzero(~pair_there)
            asked = np.concatenate([word[open_words], keys[open_pairs]])
            kind = np.repeat(np.array([0, 1], np.int8), [len(open_words), len(open_pairs)])
            texts_asking = number[of_text[np.concatenate([open_words, open_pairs])]]
            blocks = list(_deal(asked % parts, {"row": texts_asking, "kind": kind, "key": asked}))
            blocks.append((int(number[0]) % parts, _packed(found)))
            part, data = zip(*blocks)
            yield pa.record_batch({
                "part": pa.array(part, pa.int64()), "origin": pa.array([number[0]] * len(part)),
                "direct": pa.array([False] * (len(part) - 1) + [True]), "data": pa.array(data, pa.binary()),
            })

    unknown = {0: (model.unknown, model.unknown_base), 1: (0.0, 0.0)}

    def deal_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The model's terms in one block for each part and some million rows."""
        held, size = [], 0
        for last, rows in chain(zip(repeat(False), batches), [(True, None)]):
            if rows is not None:
                held.append(rows)
                size += rows.num_rows
            if size and (last or size >= HELD_TERMS):
                some = pa.Table.from_batches(held)
                columns = {c: some[c].to_numpy() for c in ("kind", "key", "value", "base")}
                part, data = zip(*_deal(columns["key"] % parts, columns))
                yield pa.record_batch({"part": pa.array(part, pa.int64()), "data": pa.array(data, pa.binary())})
                held, size = [], 0

    def answer(asked: pa.Table, packed: pa.Table) -> pa.Table:
        terms, known = _blocks(packed) if packed.num_rows else packed, {}
        for k in unknown:
            own = terms.filter(pa.compute.equal(terms["kind"], k)).sort_by("key") if terms.num_rows else None
            known[k] = [own[c].to_numpy() if terms.num_rows else np.empty(0) for c in ("key", "value", "base")]
        out = []
        for direct, data in zip(*(asked[c].to_pylist() for c in ("direct", "data"))) if asked.num_rows else ():
            if not direct:
                wanted = pa.ipc.open_stream(data).read_all()
                row, kind, key = (wanted[c].to_numpy() for c in ("row", "kind", "key"))
                texts, text = np.unique(row, return_inverse=True)
                sums = np.zeros((3, len(texts)))
                for k, (keys, *values) in known.items():
                    at, there = _lookup(keys, key[kind == k])
                    found = [np.where(there, v[at] if len(v) else 0.0, u) for v, u in zip(values, unknown[k], strict=True)]
                    sums += [np.bincount(text[kind == k], x, minlength=len(texts)) for x in (*found, there & (k == 0))]
                nothing = np.zeros(len(texts))
                data = _packed(_sums(texts, pa.nulls(len(texts), pa.int64()), nothing, sums[2], sums[1], sums[0]))
            out.append(data)
        origin = asked["origin"].combine_chunks() if asked.num_rows else pa.array([], pa.int64())
        return pa.table({"origin": origin, "data": pa.array(out, pa.binary())})

    def add_up(answers: pa.Table) -> pa.Table:
        found = _blocks(answers)
        texts = found.filter(pa.compute.greater(found["n_tokens"], 0)).sort_by("row")
        place = np.searchsorted(texts["row"].to_numpy(), found["row"].to_numpy())
        total = [np.bincount(place, found[c].to_numpy(), minlength=len(texts)) for c in SUMS]
        return pa.Table.from_batches([_sums(texts["row"].to_numpy(), texts["doc_id"].combine_chunks(), *total)]).drop_columns("row")

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    questions = numbered.mapInArrow(ask, "part long, origin long, direct boolean, data binary")
    tables = model.terms.select("kind", "key", "value", "base").mapInArrow(deal_terms, "part long, data binary")
    answers = questions.groupBy("part").cogroup(tables.groupBy("part")).applyInArrow(answer, "origin long, data binary")
    return answers.groupBy("origin").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them, chosen by a checksum of the id."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
