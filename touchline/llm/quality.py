"""Quality rules for texts: counts of repetition and symbols, and how far a text is from its language.

Each language's own texts give two histograms: how characters fall into
classes (small and capital letters, digits, blanks, punctuation and so on),
and how often its most common words occur.  A text is compared with them by
the Jensen-Shannon distance, which is 0 for equal histograms and 1 for ones
without anything in common.  A short text strays by chance, so each
comparison has a least number of words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchline.llm.tables import corpus_table
from touchline.llm.texts import mix, text_groups, words

#: Words of a language's histogram; languages with a reference, at most, and the words that they must have.
COMMON_WORDS, MAX_LANGUAGES, LEAST_WORDS = 50, 256, 2_000
#: From so many words on, a text whose distance is above the limit is rejected.
CLASS_WORDS, CLASS_LIMIT = 20, 0.33
WORD_WORDS, WORD_LIMIT = 200, 0.35
SYMBOLS = b"#*$%&|<>"
#: Different words that a task counts before it passes them on.
HELD_WORDS = 1_000_000
REPEATED_RUN = 5
_BLANKS = b" \t\n\v\f\r"
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".,;:?!'\"()-"]


def _class_of_byte() -> np.ndarray:
    """The class of a character by its first byte; bytes that continue a character have the last class."""
    out = np.full(256, len(_CLASSES))
    for i, members in enumerate(_CLASSES):
        out[list(members)] = i
    for i, first in enumerate((0xC0, 0xE0, 0xF0), len(_CLASSES) + 1):
        out[first:] = i
    out[0x80:0xC0] = len(_CLASSES) + 4
    return out


CLASS_OF_BYTE = _class_of_byte()
N_CLASSES = int(CLASS_OF_BYTE.max())


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def character_classes(counts: np.ndarray) -> np.ndarray:
    """The characters of each class, from the counts of a text's bytes."""
    return np.bincount(CLASS_OF_BYTE, counts, N_CLASSES + 1)[:N_CLASSES]


def distance(found: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 if one is empty."""
    if not found.sum() or not reference.sum():
        return 0.0
    p, q = found / found.sum(), reference / reference.sum()
    middle = (p + q) / 2
    parts = [x[x > 0] * np.log2(x[x > 0] / middle[x > 0]) for x in (p, q)]
    return float(np.sqrt(max(sum(x.sum() for x in parts) / 2, 0)))


def repeated_words(hashes: np.ndarray, run: int = REPEATED_RUN) -> int:
    """Words that lie in a run of ``run`` words which the text has more than once."""
    if len(hashes) <= run:
        return 0
    runs = hashes[: len(hashes) - run + 1]
    for i in range(1, run):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - run + 1 + i])
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.union1d(order[1:][same], order[:-1][same])
    edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + run, minlength=len(hashes) + 1)
    return int((np.cumsum(edges) > 0).sum())


@dataclass
class References:
    """Histograms of each language: of character classes, and of the words in ``places``, the rest last."""

    places: dict[bytes, int]
    classes: dict[str, np.ndarray]
    words: dict[str, np.ndarray]

    def distances(self, lang: str | None, classes: np.ndarray, found: np.ndarray) -> tuple[float, float]:
        """Distances from the text's own language, or from the nearest one if that is too far or not known.

        A text in a language without a reference has no distance.
        """
        if lang is not None and lang not in self.classes:
            return 0.0, 0.0
        to = lambda x: (distance(classes, self.classes[x]), distance(found, self.words[x]))
        own = to(lang) if lang is not None else (1.0, 1.0)
        if own[0] <= CLASS_LIMIT and own[1] <= WORD_LIMIT:
            return own
        return min(map(to, self.classes), key=sum, default=(0.0, 0.0))


def language_references(docs: DataFrame, least_words: int = LEAST_WORDS) -> References:
    """The histograms of all texts of each language of ``docs`` (lang, text).

    What comes to the driver is ``COMMON_WORDS`` words and the classes of at
    most ``MAX_LANGUAGES`` languages, those with most words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for rows, texts in text_groups(batches):
            for lang, text in zip(rows["lang"].to_pylist(), texts, strict=True):
                for part in words(text):
                    held[lang].update(part)
                for i, n in enumerate(character_classes(byte_counts(text)).tolist()):
                    held[lang][b" %d" % i] += int(n)
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from counted(held)
                held.clear()
        yield from counted(held)

    def counted(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            columns = {"lang": pa.array([lang] * len(found)), "term": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())}
            yield pa.record_batch(columns)

    known = docs.select("lang", "text").where("lang is not null")
    counts = known.mapInArrow(count, "lang string, term binary, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    # Blanks occur in no word, so terms with one are classes.
    is_class = F.substring("term", 1, 1) == F.lit(b" ")
    rank = F.row_number().over(Window.partitionBy("lang", "class").orderBy(F.desc("n"), "term"))
    terms = counts.withColumn("class", is_class).persist()
    languages = terms.where("not class").groupBy("lang").agg(F.sum("n").alias("words")).where(F.col("words") >= least_words)
    totals = dict(map(tuple, languages.orderBy(F.desc("words"), "lang").limit(MAX_LANGUAGES).collect()))
    chosen = terms.where(F.col("lang").isin(list(totals))).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    found = [(r["lang"], bytes(r["term"]), r["n"]) for r in chosen.select("lang", "term", "n").collect()]
    terms.unpersist()
    places = {term: i for i, term in enumerate(sorted({t for _, t, _ in found if t[:1] != b" "}))}
    out = References(places, {x: np.zeros(N_CLASSES) for x in totals}, {x: np.zeros(len(places) + 1) for x in totals})
    for lang, term, n in found:
        if term[:1] == b" ":
            out.classes[lang][int(term)] = n
        else:
            out.words[lang][places[term]] = n
    for lang, n in totals.items():
        out.words[lang][-1] = n - out.words[lang].sum()
    return out


def quality_rules(docs: DataFrame, references: References) -> DataFrame:
    """Measures of every row of ``docs`` (doc_id, lang, text) and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance and word_distance.  A
    text fails with under ten words or with over a fifth of them in repeated
    runs; a null text has no words.  Other texts are kept unless one of their
    distances is above its limit.  Repeated rows are judged each; other
    columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(references)

    def measure(lang: str | None, text: bytes) -> tuple:
        known, hashes, found = shipped.value, [np.empty(0, np.uint64)], np.zeros(len(shipped.value.places) + 1)
        for part in words(text):
            hashes.append(np.fromiter(map(xxh3_64_intdigest, part), np.uint64, len(part)))
            at = np.fromiter(map(known.places.get, part, repeat(len(known.places))), np.int64, len(part))
            found += np.bincount(at, minlength=len(found))
        hashes = np.concatenate(hashes)
        counts = byte_counts(text)
        lines = [line for line in text.split(b"\n") if line.strip()]
        n, again = len(hashes), repeated_words(hashes)
        failed = n < 10 or 100 * again > 20 * n
        classes = character_classes(counts)
        of_class, of_words = known.distances(lang, classes, found)
        strange = (n >= CLASS_WORDS and of_class > CLASS_LIMIT) or (n >= WORD_WORDS and of_words > WORD_LIMIT)
        in_words = int(classes.sum()) - int(counts[list(_BLANKS)].sum())
        return n, in_words, int(counts[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), again, failed, not failed and not strange, of_class, of_words

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            measures = zip(*map(measure, rows["lang"].to_pylist(), texts), strict=True)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, measures)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"]
    kinds = ["long"] * 6 + ["boolean"] * 2 + ["double"] * 2
    return docs.select("doc_id", "lang", "text").mapInArrow(judge, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, against the languages of the same documents."""
    docs = corpus_table(spark, folder, "documents")
    return quality_rules(docs, language_references(docs))
