"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut the same bytes, so each has an ascending list of the
places where its tokens end.  Places that occur in both lists cut the text
into groups: the fewest tokens of either side that cover the same bytes.

Neither tokenizer has a token that crosses the start of a word after a blank, so
a word always gets the same tokens, and each different one in a batch of texts
is encoded and aligned once.

Most groups are one token against one.  Their ends are equal at a constant
shift between the two lists, so the lists are compared in slices of doubling
length at that shift.  Where they differ, the group is followed token by token
until both sides meet again, which gives the new shift.

The last tokens of a group end together; such a pair is a link.  How often a
pair of ids is linked in all texts tells which tokens stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import SPLIT_PATTERN
from touchline.llm.tables import corpus_table
from touchline.llm.texts import text_groups
from touchline.session import write_and_reload

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: No token of either tokenizer crosses the start of a blank that follows another character, so texts are cut there.
_PIECE = re.compile(r" (\s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?)")
_PIECE_END = re.compile(r"\S (?=\s*\S)")
#: Long texts are cut into pieces, and pieces encoded, in segments of about this many characters.
SEGMENT_CHARS = 1 << 16
#: Bytes of the texts that are aligned together.
GROUP_BYTES = 2 << 20
#: The most pairs of ids that every task gets the counts of.
SHIPPED_PAIRS = 1 << 20
#: Links that a task counts before it passes them on, and texts whose links it looks up together.
HELD_LINKS, LINK_ROWS = 2_000_000, 256


def byte_vocabulary(content: str) -> dict[bytes, int]:
    """The bytes of each entry of a byte-level BPE file, which writes bytes without a visible sign as letters from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(content)["model"]["vocab"].items() if set(token) <= byte_of.keys()}


class Lists:
    """Lists of numbers, held one after the other."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes.astype(np.int32)
        self.starts = np.cumsum(sizes, dtype=np.int32) - self.sizes

    def take(self, at: np.ndarray) -> np.ndarray:
        """The lists at some places, joined."""
        sizes = self.sizes[at]
        places = np.repeat(self.starts[at] - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self.values[places]


def _spelling(spelt: list[bytes]) -> Lists:
    """The bytes that each id of a tokenizer stands for."""
    return Lists(np.frombuffer(b"".join(spelt), np.uint8), np.array(list(map(len, spelt)), np.int64))


def _pieces(text: str) -> Iterator[list[str]]:
    """A text cut at blanks, each left out of the piece that it begins (the text counts as having one before it)."""
    start = 0
    while cut := _PIECE_END.search(text, start + SEGMENT_CHARS):
        yield _PIECE.findall(" " + text[start : cut.start() + 1])
        start = cut.end()
    rest = text[start:]
    yield [rest] if rest.isspace() else _PIECE.findall(" " + rest)


@dataclass
class Aligned:
    """The aligned pieces of some texts: the tokens and groups of each different piece, and the pieces of each text."""

    tokens: dict[str, Lists]
    pieces: list[np.ndarray]

    def of_texts(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The values ``name`` of all texts, joined, and how many each text has."""
        lists = self.tokens[name]
        return lists.take(np.concatenate(self.pieces)), np.array([lists.sizes[p].sum() for p in self.pieces])


class Tokenizers:
    """A byte-level BPE (A) and a piece BPE with byte fallback (B), and the bytes of all their tokens."""

    def __init__(self, byte_file: str, piece_file: bytes):
        special = {t["content"] for t in json.loads(byte_file)["added_tokens"]}
        ranks = {token: i for token, i in byte_vocabulary(byte_file).items() if token.decode(errors="replace") not in special}
        self.a = tiktoken.Encoding("entries", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        a_spelt = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_spelt[i] = token
        piece = self.b.id_to_piece
        self.a_spelling = _spelling(a_spelt)
        self.b_spelling = _spelling([
            bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())
        ])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, each after a blank, by A and B."""
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        # Blanks at the end of a text would join the one before the next piece.
        last = np.array([False, *(p[-1].isspace() for p in pieces)])[:-1]
        segment = np.cumsum([len(p) + 1 for p in pieces]) // SEGMENT_CHARS
        starts = np.flatnonzero((np.diff(segment, prepend=-1) > 0) | last).tolist()
        for start, end in pairwise([*starts, len(pieces)]):
            text = " ".join(pieces[start:end])
            a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()))
            b.append(self.b.encode(text))
        return np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)

    def spelt(self, piece: str) -> bool:
        """Whether B's tokens of a piece stand for its own bytes; A cuts the bytes themselves."""
        return self.b_spelling.take(np.array(self.b.encode(piece), np.int64)).tobytes() == b" " + piece.encode()

    def align(self, texts: list[str]) -> Aligned:
        """Each different piece of the texts is encoded and aligned once."""
        numbers: dict[str, int] = {}
        of_texts = []
        for text in texts:
            found = [np.empty(0, np.int64)]
            for part in _pieces(text):
                found.append(np.array([numbers.setdefault(p, len(numbers)) for p in part], np.int64))
            of_texts.append(np.concatenate(found))
        pieces = list(numbers)
        a, b = self.encode(pieces)
        known = np.ones(len(pieces), bool)
        if self.b_spelling.take(b).tobytes() != b"".join(b" " + p.encode() for p in pieces):
            known = np.fromiter(map(self.spelt, pieces), bool, len(pieces))
            pieces = [p for p, there in zip(pieces, known, strict=True) if there]
            a, b = self.encode(pieces)
            place = np.cumsum(known) - 1
            of_texts = [place[t] if known[t].all() else t[:0] for t in of_texts]
        ends = np.cumsum(self.a_spelling.sizes[a]), np.cumsum(self.b_spelling.sizes[b])
        places = common_ends(*ends)
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        tokens = {}
        for side, ids, end, place in zip("ab", (a, b), ends, places, strict=True):
            tokens[side + "_ids"] = Lists(ids, np.diff(np.searchsorted(end, piece_ends, "right"), prepend=0))
            groups = np.diff(np.searchsorted(end[place], piece_ends, "right"), prepend=0)
            tokens[side + "_groups"] = Lists(np.diff(place, prepend=-1), groups)
            tokens[side + "_links"] = Lists(ids[place].astype(np.int32), groups)
        return Aligned(tokens, of_texts)


@lru_cache(maxsize=1)
def tokenizers(byte_file: str, piece_file: bytes) -> Tokenizers:
    """Built once for each Python worker."""
    return Tokenizers(byte_file, piece_file)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; both ascend and have the same last value."""
    x, y = array("i", a.astype(np.int32).tobytes()), array("i", b.astype(np.int32).tobytes())
    starts, ends, shifts = [], [], []
    start = i = shift = 0
    while True:
        length = 1
        while i + length <= len(x) and x[i : i + length] == y[i + shift : i + shift + length]:
            i += length
            length *= 2
        while length > 1:
            length //= 2
            if i + length <= len(x) and x[i : i + length] == y[i + shift : i + shift + length]:
                i += length
        starts.append(start)
        ends.append(i)
        shifts.append(shift)
        if i == len(x):
            break
        j = i + shift
        p, q = x[i], y[j]
        while p != q:
            if p < q:
                i += 1
                p = x[i]
            else:
                j += 1
                q = y[j]
        start, shift = i, j - i
        i += 1
    lengths = np.array(ends, np.int64) - np.array(starts, np.int64)
    before = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(np.array(starts, np.int64) - before, lengths)
    return places, places + np.repeat(np.array(shifts, np.int64), lengths)


def _column(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(values.astype(np.int32, copy=False)))


class TokenizerFiles:
    """The two tokenizers' files, read where the job is started and shipped to the executors."""

    def __init__(self, spark: SparkSession, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as entries, open(piece_path, "rb") as pieces:
            self.files = spark.sparkContext.broadcast((entries.read(), pieces.read()))

    def load(self) -> Tokenizers:
        return tokenizers(*self.files.value)


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The tokens of every row of ``docs`` (doc_id, text) by both tokenizers, in groups that cover the same bytes.

    Returns doc_id, a_ids, b_ids, and for each group the number of its tokens
    in a_groups and b_groups.  Null and empty texts, and those that a tokenizer
    can't spell, have no tokens.  Repeated rows are all returned; other columns
    are ignored.
    """
    files = TokenizerFiles(docs.sparkSession, byte_path, piece_path)
    names = ["a_ids", "b_ids", "a_groups", "b_groups"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = files.load()
        for rows, texts in text_groups(batches, group_bytes=GROUP_BYTES):
            found = both.align([text.decode() for text in texts])
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *(_column(*found.of_texts(c)) for c in names)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, " + ", ".join(f"{c} array<int>" for c in names))


def described_alignments(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """What :func:`align` finds, in short: row (a number of the row), doc_id, n_a, n_b, n_groups, groups_sha256, a_links and b_links.

    A link is the last token of A and the last of B in a group.
    """
    files = TokenizerFiles(docs.sparkSession, byte_path, piece_path)
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a_links", "b_links"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = files.load()
        marks = [id_marks(len(x.sizes), last) for x, last in ((both.a_spelling, "|"), (both.b_spelling, ";"))]
        for rows, texts in text_groups(batches, group_bytes=GROUP_BYTES):
            found = both.align([text.decode() for text in texts])
            written = written_pieces(found.tokens, *marks)
            digests = [sha256(b"".join(map(written.__getitem__, p.tolist()))[:-1]).hexdigest() if len(p) else "" for p in found.pieces]
            counts = [pa.array([found.tokens[c].sizes[p].sum() for p in found.pieces], pa.int64()) for c in ("a_ids", "b_ids", "a_groups")]
            links = [_column(*found.of_texts(c)) for c in ("a_links", "b_links")]
            yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], *counts, pa.array(digests), *links], names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kinds = [*["long"] * 5, "string", "array<int>", "array<int>"]
    return numbered.mapInArrow(encode, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Few rows at a time, with the pair of ids (A's in the upper half) of each of their links, and the place of its row."""
    for batch in batches:
        for start in range(0, batch.num_rows, LINK_ROWS):
            rows = batch.slice(start, LINK_ROWS)
            a, b = (rows[c].flatten().to_numpy().astype(np.int64) for c in ("a_links", "b_links"))
            yield rows, (a << 32) | b, np.repeat(np.arange(rows.num_rows), np.diff(rows["a_links"].offsets.to_numpy()))


def pair_counts(described: DataFrame) -> DataFrame:
    """pair (A's id in the upper half), n (its links in all rows of ``described``) and best (whether no A id is linked with its B id more often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, pairs, _ in _links(batches):
            held.append(pairs)
            if sum(map(len, held)) > HELD_LINKS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"pair": pa.array(pair), "n": pa.array(n.astype(np.int64))})

    links = described.select("a_links", "b_links").mapInArrow(count, "pair long, n long")
    counts, _ = write_and_reload(links.groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    return counts.join(highest, b_id == F.col("b_id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


@lru_cache(maxsize=4)
def id_marks(n: int, last: str) -> list[bytes]:
    """The ids below ``n`` as text with a comma after it, then with the mark that ends a side of a group."""
    return [f"{i}{end}".encode() for end in ("," + last) for i in range(n)]


def written_pieces(tokens: dict[str, Lists], a_marks: list[bytes], b_marks: list[bytes]) -> list[bytes]:
    """The groups of each piece as text: ``a1,a2|b1;a3|b2;``; the marks are those of :func:`id_marks`."""
    a, b, a_groups, b_groups = (tokens[c].values for c in ("a_ids", "b_ids", "a_groups", "b_groups"))
    out = np.empty(len(a) + len(b), object)
    for ids, marks, own, places in (
        (a, a_marks, a_groups, np.arange(len(a)) + np.repeat(np.cumsum(b_groups) - b_groups, a_groups)),
        (b, b_marks, b_groups, np.arange(len(b)) + np.repeat(np.cumsum(a_groups), b_groups)),
    ):
        codes = ids.copy()
        codes[np.cumsum(own) - 1] += len(marks) // 2
        out[places] = list(map(marks.__getitem__, codes.tolist()))
    written, ends = out.tolist(), np.cumsum(tokens["a_ids"].sizes + tokens["b_ids"].sizes).tolist()
    return [b"".join(written[start:end]) for start, end in zip([0, *ends[:-1]], ends)]


def alignment_report(docs: DataFrame, byte_path: str, piece_path: str, shipped_pairs: int = SHIPPED_PAIRS) -> DataFrame:
    """Counts of tokens, groups and links of every row of ``docs`` (doc_id, text), how common its links are, and a digest of its groups.

    Texts without tokens (see :func:`align`) have zeros and an empty digest.
    The frequent pairs are shipped to all tasks, at most ``shipped_pairs`` of
    them; links of other pairs are joined with the table of counts.
    """
    described, _ = write_and_reload(described_alignments(docs, byte_path, piece_path), "aligned")
    counts, _ = write_and_reload(pair_counts(described), "token-pair-counts")
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    power = max(sizes, default=-1) + 1
    while power > 0 and sum(n for p, n in sizes.items() if p >= power - 1) <= shipped_pairs:
        power -= 1
    is_frequent = F.floor(F.log2("n")) >= power
    frequent = counts.where(is_frequent).toArrow().sort_by("pair")
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def found(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = shipped.value[0]
        if not len(known):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return place, known[place] == pairs

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pairs, row in _links(batches):
            place, there = found(pairs)
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            if there.any():
                np.add.at(n_best, row[there], shipped.value[2][place[there]])
                np.add.at(count_sum, row[there], shipped.value[1][place[there]])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(n_best), pa.array(count_sum)], [*kept, "n_best", "count_sum"])

    def other_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pairs, row in _links(batches):
            other = np.flatnonzero(~found(pairs)[1])
            yield pa.record_batch({"row": batch["row"].take(pa.array(row[other])), "pair": pa.array(pairs[other])})

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    whole = described.mapInArrow(add_up, ", ".join(f"{c} {'string' if 'sha' in c else 'long'}" for c in [*kept, "n_best", "count_sum"]))
    rare = (
        described.select("row", "a_links", "b_links").mapInArrow(other_links, "row long, pair long").join(counts.where(~is_frequent), "pair")
        .groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
    )
    return whole.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]
    return alignment_report(corpus_table(spark, folder, "documents"), *paths)
