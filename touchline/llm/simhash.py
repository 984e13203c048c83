"""SimHash fingerprints and the search for near ones.

Each term of a text (its words and its pairs of neighbouring words) votes
with its weight on every bit of the fingerprint, for or against as the
term's hash has it.  Texts that share many terms agree in most bits.  The
search cuts fingerprints into one block more than the chosen radius: two of
them within the radius are equal in one block at least, so a table keyed by
each block finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import mix, pair_hashes, text_groups, word_hashes

BITS = 256
#: What a pair of words weighs against a single word, which unrelated texts of a language share.
PAIR_WEIGHT = 8
_LANES = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def votes(terms: np.ndarray) -> np.ndarray:
    """For each bit, the terms for it less the terms against it."""
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(terms), 1 << 16):
        some = terms[start : start + (1 << 16)]
        bits = np.unpackbits(mix(some[:, None] ^ _LANES).view(np.uint8), axis=1)
        total += 2 * bits.sum(axis=0, dtype=np.int32).astype(np.int64) - len(some)
    return total


@lru_cache(maxsize=8)
def fingerprint(text: bytes) -> bytes:
    """The fingerprint of a UTF-8 text; all zero for one without words."""
    words = word_hashes(text)
    return np.packbits(votes(words) + PAIR_WEIGHT * votes(pair_hashes(words)) > 0).tobytes()


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two hexadecimal fingerprints."""
    differing = sum(
        F.bit_count(_block(a, i, 32).bitwiseXOR(_block(b, i, 32))) for i in range(BITS // 32)
    )
    return 1 - differing / F.lit(float(BITS))


def _block(fingerprint_hex: Column, i: int, bits: int) -> Column:
    width = bits // 4
    return F.conv(F.substring(fingerprint_hex, i * width + 1, width), 16, 10).cast("long")


def with_fingerprints(rows: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and a fingerprint (hexadecimal) of each text column.

    ``texts`` maps text columns to the names of their fingerprints.  Null and
    empty texts have the fingerprint of no votes, all zero.  Other columns
    are left out.
    """
    kept = rows.select(*keep, *texts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, _ in text_groups(batches, next(iter(texts))):
            found = [
                pa.array([fingerprint(t or b"").hex() for t in group[name].cast(pa.binary()).to_pylist()], pa.string())
                for name in texts
            ]
            yield pa.RecordBatch.from_arrays([*(group[c] for c in keep), *found], [*keep, *texts.values()])

    kinds = dict(kept.dtypes)
    fields = [f"`{c}` {kinds[c]}" for c in keep] + [f"`{c}` string" for c in texts.values()]
    return kept.mapInArrow(add, ", ".join(fields))


def near_fingerprints(prints: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs of different fingerprints within ``radius`` bits: a, b (a before b) and distance.

    ``prints`` has a column fingerprint; equal ones are joined to one first,
    so the copies of a text cost nothing.  ``radius`` + 1 divides the bits
    into blocks of whole hexadecimal digits (1, 3 or 7).
    """
    width = BITS // (radius + 1)
    blocks = F.posexplode(F.array(*(F.substring("fingerprint", i * width // 4 + 1, width // 4) for i in range(radius + 1))))
    tables = prints.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", blocks)
    a, b = tables.alias("a"), tables.alias("b")
    same = (F.col("a.pos") == F.col("b.pos")) & (F.col("a.col") == F.col("b.col"))
    distance = ((1 - likeness(F.col("a"), F.col("b"))) * BITS).cast("int")
    return (
        a.join(b, same & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .withColumn("distance", distance)
        .where(F.col("distance") <= radius)
        .distinct()
    )
