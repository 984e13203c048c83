"""Token alignment against plain readings: sets of ends, and counters of linked pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchline.llm import alignment

ZEROS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


@pytest.fixture(scope="module")
def plain(paths):
    """Tokens of a text by both libraries, each with its bytes; none if they don't spell a blank and the text."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    vocabulary = alignment.byte_vocabulary(open(paths[0], encoding="utf-8").read())
    spelt = {i: token for token, i in vocabulary.items()}

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(text):
        both = [(i, spelt[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in b.encode(text)]
        whole = (" " + text).encode()
        return both if text and all(b"".join(t for _, t in side) == whole for side in both) else ([], [])

    return encode


def expected(texts, plain):
    found = []
    for text in texts:
        sides = plain(text or "")
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        common, groups, at = sorted(set(ends[0]) & set(ends[1])), [], [0, 0]
        for end in common:
            to = [e.index(end, p) + 1 for e, p in zip(ends, at)]
            groups.append([[i for i, _ in side[p:q]] for side, p, q in zip(sides, at, to)])
            at = to
        found.append((sides, groups))
    pairs = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    for (a, b), groups in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            len(a), len(b), len(groups), len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


ODD = [
    None, "", " ", "  \n ", "plain words, and more", "plain words, and more", "a▁b is spelt otherwise", "é😀 ñ 漢字かな", "<|endoftext|> </s> <s>",
    "tab\there\r\n  indented   text  ", "x" * 300, " no breaks　", "nul\x00 byte", "1234567890 12.5%",
]


@pytest.mark.parametrize("shipped_pairs", [0, 8, alignment.SHIPPED_PAIRS])
def test_odd_texts(spark, paths, plain, shipped_pairs):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(ODD)], "doc_id long, text string, row int, pair int")
    found = alignment.alignment_report(docs, *paths, shipped_pairs).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == dict(enumerate(expected(ODD, plain)))
    assert len(found) == len(ODD) and all(tuple(found[i][1:]) == ZEROS for i in range(len(ODD)) if found[i].doc_id in (0, 1, 6))


def test_groups_cover_the_same_bytes(spark, paths):
    texts = ["Über  uns: 12,5 % mehr", None, "a▁b", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in alignment.align(docs, *paths).collect()}
    both = alignment.Tokenizers(open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read())
    for i, text in enumerate(texts):
        ends = [np.cumsum([spelt.sizes[x] for x in ids]) for spelt, ids in ((both.a_spelling, found[i].a_ids), (both.b_spelling, found[i].b_ids))]
        places = [np.cumsum(groups) - 1 for groups in (found[i].a_groups, found[i].b_groups)]
        if i in (1, 2):
            assert not found[i].a_ids and not found[i].b_groups
        else:
            assert ends[0][places[0]].tolist() == ends[1][places[1]].tolist() == np.intersect1d(*ends).tolist()
            assert both.a_spelling.take(np.array(found[i].a_ids)).tobytes().decode() == " " + text


def test_no_texts(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(docs, *paths).collect() == []


def test_common_ends():
    rng = np.random.default_rng(4)
    for size in (1, 2, 9, 500):
        for share in (0.1, 0.5, 0.95):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) for _ in "ab")
            found = alignment.common_ends(a, b)
            _, i, j = np.intersect1d(a, b, return_indices=True)
            assert (found[0] == i).all() and (found[1] == j).all() and len(found[0]) == len(i)


@pytest.mark.parametrize("segment_chars", [7, alignment.SEGMENT_CHARS])
def test_pieces_are_encoded_as_whole_texts(paths, monkeypatch, segment_chars):
    monkeypatch.setattr(alignment, "SEGMENT_CHARS", segment_chars)
    both = alignment.Tokenizers(open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read())
    texts = [
        "It isn't  so long,   but it is cut\n often. " * 9, "no_blanks" * 40, " lead", "trail ", "a b c d e f g h i j ", "tabs\t \tand\n\n lines \n",
        "\x1c odd \x1f separators\x1d x", "wide\u2003 \u3000blanks \u00a0", " " * 50_000, "x" + " " * 50_000 + "\n" * 50_000 + "y", "\t" * 50_000 + " z\n",
    ]
    found = both.align(texts)
    a, b = (np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in map(found.of_texts, ("a_ids", "b_ids")))
    for i, text in enumerate(texts):
        assert a[i].tolist() == both.a.encode_ordinary(" " + text) and b[i].tolist() == both.b.encode(text), text[:20]


def test_documents(spark, folder, plain):
    rows = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    found = alignment.aligned_documents(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter((r["doc_id"], *x) for r, x in zip(rows, expected([r["text"] for r in rows], plain), strict=True))
