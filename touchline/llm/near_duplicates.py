"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A text is the set of its word shingles.  Its signature has 40 symbols of 16
bits, each the low bits of the smallest value that one hash function takes on
the set; two signatures differ in about (1 - similarity) of their symbols.

Signatures are split into chunks of five symbols.  If two differ in at most
15 symbols, one of the eight chunks has one error at most (pigeonhole), so
they meet in a table keyed by that chunk with the wrong symbol left out.
Every chunk is entered once for each symbol that may be wrong.  At a
similarity of 0.8 the expected distance is 8, and the tables miss a pair in
about 50,000.

Signatures that meet and lie near each other form candidate groups.  Inside a
group full shingle sets are compared, in tiles of bounded size, and only the
links that hold them together leave a task; no list of all pairs exists.
Equal sets are joined to one before any of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.components import connected_components
from touchline.llm.filters import key_filter, may_contain
from touchline.llm.tables import corpus_table, text_key
from touchline.llm.texts import mix, text_groups, word_hashes
from touchline.session import write_and_reload

CHUNKS, CHUNK_SYMBOLS = 8, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Signatures further apart than this are not compared in full; at a similarity of 0.8 one pair in 50,000 is.
MAX_DISTANCE = 19
#: Members of a tile's side, and shingles that its sets hold together.
TILE_MEMBERS, TILE_SHINGLES = 1_024, 1 << 21
_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:SYMBOLS], _SEEDS[SYMBOLS:] | np.uint64(1)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, an empty one has none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = words[: len(words) - width + 1]
    for i in range(1, width):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i])
    return np.unique(runs)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of symbols for each set; the sets are not empty."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for i in range(SYMBOLS):
        out[:, i] = np.minimum.reduceat((values ^ _FLIPS[i]) * _FACTORS[i], starts) >> np.uint64(20)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature, the keys of its chunks with each symbol left out in turn."""
    keys = []
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK_SYMBOLS):
            key = np.full(len(signature), chunk * CHUNK_SYMBOLS + wrong + 1, np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i != wrong:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, chunk * CHUNK_SYMBOLS + i])
            keys.append(key)
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _spanning(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Few edges that connect what the edges (a, b) connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, x, before[y])
        np.minimum.at(label, y, before[x])
        label = label[label]
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[label[tied]])], ["a", "b"])


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by tile, regrouped so that no tile is cut; a tile's size is bounded."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles = batch["tile"].to_numpy()
        new = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
        if held and held[-1]["tile"][-1].as_py() != tiles[0]:
            new = np.r_[0, new]
        if len(new):
            last = int(new[-1])
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_tiles(batches):
        tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
        signature = _matrix(table["signature"])
        first, found = np.arange(len(tile)), []
        for step in range(1, len(tile)):
            first = first[first < len(tile) - step]
            first = first[tile[first] == tile[first + step]]
            if not len(first):
                break
            same = (signature[first] == signature[first + step]).sum(axis=1)
            near = first[same >= SYMBOLS - MAX_DISTANCE]
            found.append(np.stack([node[near], node[near + step]]))
            if sum(x.shape[1] for x in found) > 1 << 20:
                edges = _spanning(*np.concatenate(found, axis=1))
                found = [np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])]
        if found:
            yield _spanning(*np.concatenate(found, axis=1))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set; sets that chains of links join have the same.

    A link: 100 times the intersection is at least ``percent`` times the union.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked, label = np.zeros(code.max() + 1, np.int32), np.arange(len(sets))
    for i in range(len(sets) - 1):
        if (label == label[i]).all():
            break
        own = code[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[code[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
        marked[own] = 0
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)) + i + 1
        joined = np.isin(label, np.append(label[near], label[i]))
        label[joined] = label[joined].min()
    return label


def _tiles(members: DataFrame, group: str, sides: Column) -> DataFrame:
    """Deal each group's members to tiles, so that any two of them share one: adds tile."""
    side = F.pmod(F.xxhash64("node", F.lit(3)), F.col("sides"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))
    return (
        members.withColumn("sides", sides.cast("long")).withColumn("side", side).withColumn("other", other)
        .withColumn("tile", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other")))
        .drop("sides", "side", "other")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach), kept (whether that is the row itself) and text_key, a hash of the
    text.  Texts without words are linked with nothing, and so are rows without
    an id, which have no component.  Rows that share an id share a component;
    repeated rows are all returned.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            sets = [shingles(t, width) for t in texts]
            full = [s for s in sets if len(s)]
            symbols = iter(signatures(full)) if full else iter(())
            columns = [
                rows["doc_id"], rows["text_key"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(symbols).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = chunk_keys(_matrix(batch["signature"])).view(np.int64)
            nodes = np.repeat(batch["node"].to_numpy(), SYMBOLS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["key", "node"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]]).tolist()
            for a, b in zip(starts, [*starts[1:], len(tile)], strict=True):
                if b - a > 1:
                    yield _spanning(node[a:b], node[a:b][linked(sets[a:b], percent)])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, texts in text_groups([batch.filter(pa.array(may_contain(candidates.value, nodes)))]):
                sets = [shingles(t, width) for t in texts]
                columns = [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "size", "shingles"])

    sketches, _ = write_and_reload(
        docs.select("doc_id", text_key("text").alias("text_key"), "text")
        .mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key binary, signature binary"),
        "sketches",
    )
    distinct, _ = write_and_reload(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "signature").agg(F.min("doc_id").alias("node")),
        "distinct-sets",
    )
    entries = distinct.select("node", "signature").mapInArrow(enter, "key long, node long")
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = _tiles(entries.join(shared, "key"), "key", F.ceil(F.col("n") / TILE_MEMBERS)).select("tile", "node")
    near = (
        met.join(distinct.select("node", "signature"), "node")
        .repartition("tile").sortWithinPartitions("tile")
        .select("tile", "node", "signature").mapInArrow(_near_signatures, "a long, b long")
    )
    groups = connected_components(near)

    # Texts outside all groups are mostly told apart where they are read, so they aren't moved.
    candidates = docs.sparkSession.sparkContext.broadcast(key_filter(groups, F.col("node")))
    sets, _ = write_and_reload(
        docs.select("doc_id", "text").where("doc_id is not null")
        .mapInArrow(full_sets, "node long, size long, shingles binary").where("size > 0").join(groups, "node"),
        "candidate-sets",
    )
    sizes = sets.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
    sides = F.least(F.col("n"), F.greatest(F.ceil(F.col("n") / TILE_MEMBERS), F.ceil(F.col("total") / TILE_SHINGLES)))
    links = (
        _tiles(sets.join(sizes, "component"), "component", sides).select("tile", "node", "shingles")
        .repartition("tile").sortWithinPartitions("tile").mapInArrow(resolve, "a long, b long")
    )
    found = connected_components(links)

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (
        sketches.join(distinct.select("set_key", "node"), "set_key", "left").join(found, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words."""
    return near_duplicates(corpus_table(spark, folder, "documents"), width=2)
