"""Quality rules and the filter audit against plain readings."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from touchline.llm import filter_audit, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i : i + 5])].append(i)
    again = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


ODD = [None, "", " \n\t ", "a b c d e " * 3, "x\n x\nx\nx\r\n\n", "é😀 # | <b>", "one two three four five six seven eight nine ten", "w " * 5000 + "end"]


def test_measures_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, None if i % 2 else "xx", "y") for i, t in enumerate(ODD)], "doc_id long, text string, lang string, kept string")
    found = quality.quality_rules(docs, quality.language_references(docs)).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in found} == {i: measures(t or "") for i, t in enumerate(ODD)}
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.quality_rules(docs.limit(0), quality.language_references(docs.limit(0))).collect() == []


def test_distance():
    found, reference = np.array([3.0, 1.0, 0.0]), np.array([1.0, 1.0, 2.0])
    p, q = [0.75, 0.25, 0], [0.25, 0.25, 0.5]
    half = [(a + b) / 2 for a, b in zip(p, q)]
    divergence = sum(x * math.log2(x / m) / 2 for side in (p, q) for x, m in zip(side, half) if x)
    assert quality.distance(found, reference) == pytest.approx(math.sqrt(divergence))
    assert quality.distance(found, found * 7) == 0 and quality.distance(found, found * 0) == 0
    assert quality.distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1


def test_rated_documents(spark, folder):
    rows = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    found = quality.rated_documents(spark, folder).collect()
    assert Counter(tuple(r[:7]) for r in found) == Counter((r["doc_id"], *measures(r["text"] or "")) for r in rows)


def test_verdict_follows_labels(spark, data_root):
    """Texts labelled good stay, most of those labelled bad go."""
    folder = f"{data_root}/sf0.01"
    found = quality.rated_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("n_words >= 20").collect()
    kept = {q: [r.kept for r in found if r.quality == q] for q in (0, 1)}
    assert sum(kept[1]) / len(kept[1]) > 0.99 and sum(kept[0]) / len(kept[0]) < 0.2


def plain_audit(rows, labels):
    """Every document goes through every order one by one."""
    marks = defaultdict(lambda: (0, 0))
    for r in labels:
        marks[r["doc_id"]] = tuple(max(a, b) for a, b in zip(marks[r["doc_id"]], (r["quality"] == 1, r["toxic"] == 1)))
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text] = min(first.get(text, doc_id), doc_id)
    failing = []
    for doc_id, text, source in rows:
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id,
        }
        failing.append((source or "", "".join(f for f, x in tests.items() if x), *(marks[doc_id] if doc_id is not None else (0, 0))))
    groups, out, removed_by = Counter(failing), Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for (part, fails, good, toxic), n in groups.items():
            leaves = min((order.index(f) for f in fails), default=5)
            for step, f in enumerate(order):
                here = n * (step == leaves)
                values = n * (step < leaves), here, n * (f in fails and leaves < step), n * (fails == f), here * good, here * toxic
                for name, x in zip(filter_audit.COUNTS, values):
                    out[part, order, step + 1, name] += x
                removed_by[part, f] += here
    return {
        (part, order, step, *(out[part, order, step, c] for c in filter_audit.COUNTS[:-1]), removed_by[part, order[step - 1]])
        for part in {g[0] for g in groups} for order in map("".join, permutations("ABCDE")) for step in range(1, 6)
    }


def test_audit_of_documents(spark, folder):
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    rows = [(r["doc_id"], r["text"] or "", r["source"]) for r in read("documents")]
    found = filter_audit.audited_documents(spark, folder).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, read("labels"))


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "", None), (3, long, ""), (4, long, "b"), (4, long, "b"), (5, "LOUD | " * 60, "b"), (None, long, "b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, part int")
    labels = [{"doc_id": 4, "quality": 1, "toxic": None}, {"doc_id": 5, "quality": 0, "toxic": 1}, {"doc_id": 5, "quality": None, "toxic": 0}]
    marks = spark.createDataFrame([tuple(r.values()) for r in labels], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.mask_counts(filter_audit.failed_texts(docs), marks)).collect()
    assert {tuple(r) for r in found} == plain_audit([(i, t or "", s) for i, t, s in rows], labels)
    assert filter_audit.audit(filter_audit.mask_counts(filter_audit.failed_texts(docs.limit(0)), marks)).collect() == []
