"""Every stage of the corpus pipeline on rows made up for the test: shared ids, missing ids and texts, extra columns."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from touchline.llm import byte_bpe

PROSE = "the river runs past the old mill and {} people walk along it every day in summer to see the {} boats go by near the {} bridge"
# Random letters that stand for a credential; made up for the test.
SECRET = "password=hunter2hunter2"


@pytest.fixture
def docs(spark):
    first, second, third = (PROSE.format(*w) for w in (("many", "red", "stone"), ("few older", "slow blue", "new wooden"), ("no", "fast", "tall iron")))
    rows = [
        (1, first, "a"), (1, second, "a"), (2, None, "a"), (2, third, "b"), (3, first, "b"), (3, first, "b"), (None, first, None), (None, second, None),
        (4, f"{third} and then {SECRET} was there for all of us to read", "a"), (5, "", "b"),
    ]
    rows = [(*r, i, "x", len(r[1] or "")) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, text_key string, n_chars int")


def numbers(df):
    return Counter(r["copy"] for r in df.collect())


def test_one_document_of_each_group_stays(spark, docs):
    found = pipeline.drop_near_duplicates(spark, docs, "")
    # 4 and 5 are copies of row 0; all other texts, also of documents that share an id, are their own.
    assert numbers(found) == Counter([0, 1, 2, 3, 6, 7, 8, 9]) and found.columns == docs.columns


def test_secrets_are_blanked(spark, docs):
    found = {r["copy"]: r for r in pipeline.blank_secrets(spark, docs, "").collect()}
    before = {r["copy"]: r for r in docs.collect()}
    assert SECRET not in found[8]["text"] and "[SECRET]" in found[8]["text"] and found[8]["n_chars"] == len(found[8]["text"])
    assert all(found[i]["text"] == before[i]["text"] for i in before if i != 8) and len(found) == len(before)


def test_each_row_is_taken_as_often_as_the_mix_says(spark, docs):
    found = pipeline.mix_sources(spark, docs, "")
    taken, words = numbers(found), Counter()
    for r in found.collect():
        words[r["source"]] += len((r["text"] or "").split())
    own = Counter()
    for r in docs.collect():
        own[r["source"]] += len((r["text"] or "").split())
    total = sum(own.values())
    targets = {s: total * w / 8 for s, w in (("a", 5), ("b", 2), (None, 1))}
    assert found.columns == docs.columns and max(taken.values()) <= 3
    assert all(abs(words[s] - targets[s]) <= 30 for s in targets if targets[s] < 3 * own[s])


def test_toxic_documents_go(spark, small):
    docs = pipeline.corpus_table(spark, small, "documents")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    kept = {r["doc_id"] for r in pipeline.drop_toxic(spark, docs, small).select("doc_id").collect()}
    clean = [i for i, toxic in labels.items() if toxic == 0]
    assert sum(i in kept for i in clean) >= 0.95 * len(clean)


def test_texts_are_encoded(spark, docs):
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    found = pipeline.encode(spark, docs, "").collect()
    expected = Counter((r["doc_id"], tuple(encoder.encode_ordinary(r["text"] or ""))) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in found) == expected and all(r["n_tokens"] == len(r["ids"]) for r in found)
