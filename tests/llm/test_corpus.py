"""The corpus operators on small rows made up for the tests, against plain readings of what they promise."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, chat, language_model, mixing, near_duplicates, personal_data, secrets, simhash, top_scores, toxicity
from touchline.llm.spans import span_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long"


def documents(spark, texts, first=1):
    """Rows with the columns of documents and one whose name operators use inside."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), 7) for i, t in enumerate(texts, first)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = documents(spark, [None, "", "one", "  \n ", "a b c d e f g " * 40, "é😀 x" * 500, "same text here", "same text here"])
    return docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))


def noisy_copies(seed, groups, copies, changed):
    """Made-up texts: each group is one random text with some words replaced."""
    rng, out = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 60))]
        out += [" ".join(w if rng.random() > changed else f"x{rng.randrange(9999)}" for w in base) for _ in range(copies)]
    return out


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    texts = noisy_copies(3, 12, 8, 0.03) + ["solo", "Solo", "", None, " "]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), width=width).collect()}
    sets = {}
    for i, t in enumerate(texts, 1):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    assert {i: r.component_id for i, r in found.items()} == label
    assert all(r.n_shingles == len(sets[i]) and r.kept == (label[i] == i) for i, r in found.items())


def test_long_texts_encode_as_a_whole(spark, ranks):
    texts = ["It's  a test, isn't it? " * 30, "a" * 900, " " * 700 + "x", "1234 abc\n\n" * 60, "", None, "é😀ñ " * 99]
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(ranks))
    tokens = byte_bpe.encode(documents(spark, texts), ranks, chunk_chars=100, overlap_chars=20).cache()
    assert {r.doc_id: r.ids for r in tokens.collect()} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts, 1)}
    assert {r.doc_id: r.text for r in byte_bpe.decode(tokens, ranks).collect()} == {i: t or "" for i, t in enumerate(texts, 1)}


def test_chat_texts_read_back(spark, ranks):
    # Invented turns; the first ones spell control strings.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> [\\INST]<s>"), (2, 0, "tool[/ROLE]", "x"), (2, 1, None, None), (None, 0, "assistant", "y")]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ranks)
    found = {r.conv_id: r for r in chat.conversation_digests(turns, ranks).collect()}
    for conv_id in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        learned = "".join(t for r, t in own if r == "assistant")
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.integers(-4, 5, (300, 6)).astype(float))]
    bad = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    found = top_scores.top_scores(table, table.where("vec_id % 20 = 0"), k=7).collect()
    for q, v in vectors[::20]:
        best = sorted((-float(np.dot(v, w)), i) for i, w in vectors if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_many_blocks_of_vectors_and_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK", 40)
    monkeypatch.setattr(top_scores, "QUERIES", 7)
    vectors = np.random.default_rng(8).integers(-9, 9, (200, 5)).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in top_scores.top_scores(rows, rows.where("vec_id % 5 = 0"), k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = vectors @ vectors.T
    assert found == {q: sorted(((i, scores[q, i]) for i in range(200) if i != q), key=lambda x: (-x[1], x[0]))[:4] for q in range(0, 200, 5)}


def test_repeated_queries_are_answered_once(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)], "vec_id long, embedding array<double>")
    query = vectors.where("vec_id = 2")
    found = top_scores.top_scores(vectors, query.unionAll(query), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(2, 1, 5, 11.0), (2, 2, 4, 9.0), (2, 3, 3, 7.0)]
    assert top_scores.top_scores(vectors.limit(0), query.limit(0), k=3).collect() == []


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 9), None if i % 7 == 0 else "abc"[min(i % 5, 2)]) for i in range(4000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = found.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.max("repeats").alias("most"), F.sum("size").alias("size")).collect()
    assert len(by_source) == 4 and sum(r.target for r in by_source) == pytest.approx(sum(r.source_size for r in by_source))
    assert all(abs(r.taken - r.target) <= 8 and r.most <= 3 and r.size == r.source_size for r in by_source)


def test_fingerprints_follow_the_share_of_common_terms(spark):
    text = " ".join(f"w{i}" for i in range(200))
    half = " ".join(f"w{i}" if i < 100 else f"x{i}" for i in range(200))
    other = " ".join(f"y{i}" for i in range(200))
    rows = spark.createDataFrame([(1, text, half), (2, text, other), (3, None, "")], "doc_id long, a string, b string")
    prints = simhash.with_fingerprints(rows, {"a": "fa", "b": "fb"}, ["doc_id"])
    near = {r.doc_id: r.n for r in prints.select("doc_id", simhash.likeness(F.col("fa"), F.col("fb")).alias("n")).collect()}
    assert near[1] > near[2] + 0.08 and near[3] == 1


def test_near_fingerprints_match_all_pairs(spark):
    rng = random.Random(2)
    base = rng.getrandbits(256)
    values = [base ^ sum(1 << b for b in rng.sample(range(256), k)) for k in (0, 1, 3, 5, 8, 40)]
    table = spark.createDataFrame([(f"{v:064x}",) for v in [*values, base]], "fingerprint string")
    found = {(r.a, r.b): r.distance for r in simhash.near_fingerprints(table).collect()}
    pairs = {tuple(sorted((f"{a:064x}", f"{b:064x}"))): (a ^ b).bit_count() for a, b in combinations(values, 2)}
    assert found == {p: d for p, d in pairs.items() if d <= 7}


def test_personal_data_spans(spark):
    # Numbers and addresses are made up; the card and account pass their checksums.
    texts = ["é a.b@c.de x", "4111 1111-1111 1111, 4111111111111112", "256.1.1.1 1.2.3.4.5.6.7.8", "call 555-123-4567 or 555-123-9999 0", "DE89 3704 0044 0532 0130 00", None]
    texts += ["SSN 123-45-6789, 321-54-9876, 123-45-6780, 123-45-6781, 123-45-6782", f"SSN 123-45-6789 {'x' * 48} 321-54-9876"]
    texts += [f"DE89 3704 0044 0532 0130 00 {after}" for after in ("Please", "12 000", "EUR")] + ["DE89370400440532013000 Bank"]
    spans = span_lists(personal_data.personal_spans(documents(spark, texts)), list(personal_data.PATTERNS), personal_data.BASE)
    assert [r.spans for r in spans.orderBy("doc_id").collect()] == [
        "email:2:10", "card:0:19", "ip:10:17,ip:18:25", "national_phone:5:17,national_phone:21:33", "iban:0:27", "",
        ",".join(f"social_security:{i}:{i + 11}" for i in range(4, 57, 13)), "social_security:4:15",
        *["iban:0:27"] * 3, "iban:0:22",
    ]


def test_secrets_are_found_and_blanked(spark):
    # Invented credentials.
    plain = ["information_retrieval_system", "understanding-the-question", "internationalization", "read_table-2"]
    train = [(w, 0) for w in plain * 20] + [(f"{random.Random(i).getrandbits(160):040x}", 1) for i in range(60)]
    ratios = secrets.train(spark.createDataFrame(train, "token string, random int"))
    texts = ['Token = "abcdefgh12" x', "key aK3jd9Xk2Lq8Zm4Vb7Nw1Rt6 end", "understanding-the-question-2", None]
    cleaned = secrets.without_secrets(documents(spark, texts), ratios)
    assert cleaned.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == ['[SECRET]" x', "key [SECRET] end", texts[2], None]


def test_names_with_dates_and_numbers_are_no_secrets(spark):
    # Invented names and credentials.
    words = "information retrieval systems understand questions about internationalization and backup archive customer invoice reports".split()
    keys = [f"{random.Random(i).getrandbits(160):040x}" for i in range(60)]
    ratios = secrets.train(secrets.labelled_strings(documents(spark, [" ".join(words), *keys])))
    names = ["backup-2024-01-15-final", "archive/2024/05/17/page-12", "invoice-000123-customer-4567"]
    texts = [f"see {name} here" for name in [*names, "aK3jd9Xk2Lq8Zm4Vb7Nw1Rt6"]]
    cleaned = secrets.without_secrets(documents(spark, texts), ratios)
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == [*texts[:3], "see [SECRET] here"]


def test_random_letters_without_digits_are_secrets(spark):
    """The first strings stand for credentials and are made up for the test."""
    random = ["kQzXwPqRtYvBnMhJgFdSaLeUc", "ZpQvXkWjRtGbHnYmUcDfSe"]
    plain = ["Donaudampfschifffahrtsgesellschaft", "internationalisation-of-the-documents", "anticonstitutionnellement/relations"]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(random + plain)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")))
    found = {r.doc_id for r in secrets.secret_spans(docs, ratios).where("valid").collect()}
    assert found == {0, 1}


def test_toxicity_on_held_out_texts(spark):
    # "blarg" stands for an insult, with endings that training never shows.
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3)) for _ in range(80)]
    text = lambda toxic: " ".join(("blarg" + rng.choice("aeiou") if toxic and rng.random() < 0.1 else rng.choice(words)) for _ in range(60))
    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id < 300"))
    found = toxicity.score(docs, model).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in found) >= 95
    untaught = toxicity.train(docs, docs.select("doc_id", "toxic").where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score(docs, untaught).collect())


def test_language_model_matches_a_normalised_one(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", range(1, 27), k=30)) for _ in range(60)] + ["", None]
    model = language_model.train(documents(spark, texts))
    lines = [(t or "").split() + [None] for t in texts]
    n, pairs = Counter(w for t in lines for w in t), Counter(p for t in lines for p in zip([None, *t], t))
    shares = lambda seen: [*language_model.good_turing(Counter(seen.values())), *[1.0] * 9999]
    total, of_words, of_pairs = sum(n.values()), shares(n), shares(pairs)
    single = {w: of_words[c - 1] * c / total for w, c in n.items()}
    left = 1 - sum(single.values())
    if left <= 1e-12:
        left = 0.5 / (total + 0.5)
        single = {w: p * (1 - left) for w, p in single.items()}

    def after(v):
        kept = {w: of_pairs[c - 1] * c / (n[v] + 0.5) for (u, w), c in pairs.items() if u == v}
        weight = (1 - sum(kept.values())) / (1 - sum(single[w] for w in kept)) if v in n else 1.0
        chances = {w: kept.get(w, weight * p) for w, p in single.items()}
        assert sum(chances.values()) + weight * left == pytest.approx(1)
        return chances, weight * left / (len(n) + 1)

    asked = [*texts[:5], "z unheard z", ""]
    found = {r.doc_id: r for r in language_model.score(documents(spark, asked), model).collect()}
    for i, t in enumerate(asked, 1):
        words = [*t.split(), None]
        known = [after(v) for v in [None, *words[:-1]]]
        assert found[i].score == pytest.approx(sum(math.log10(c.get(w, other)) for (c, other), w in zip(known, words)))


def test_language_model_finds_frequent_terms_without_shuffle_files(spark, monkeypatch):
    files = lambda: set(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").split())
    docs = documents(spark, ["a b c a b d", "b c a a", "e a b"])
    scores = []
    for words, pairs in (2, 3), (0, 0), (1000, 1000):
        monkeypatch.setattr(language_model, "SHIPPED_WORDS", words)
        monkeypatch.setattr(language_model, "SHIPPED_PAIRS", pairs)
        model = language_model.train(docs)
        before = files()
        found = language_model.score(docs, model)
        assert not [f for f in files() - before if "shuffle_" in f]
        scores.append([r.score for r in found.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[2]) and scores[1] == pytest.approx(scores[2])


def test_odd_rows_have_a_result(spark, odd_docs, ranks):
    model = language_model.train(odd_docs)
    rows = {
        "components": near_duplicates.near_duplicates(odd_docs), "mix": mixing.mix_sources(odd_docs),
        "ids": byte_bpe.encode(odd_docs, ranks, 200, 20), "scores": language_model.score(odd_docs, model),
        "toxic": toxicity.score(odd_docs, toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(1).alias("toxic")))),
    }
    assert {name: df.count() for name, df in rows.items()} == dict.fromkeys(rows, 10)


def test_empty_tables_give_empty_results(spark, odd_docs, ranks):
    none = odd_docs.where("doc_id < 0")
    model = language_model.train(none)
    for df in (near_duplicates.near_duplicates(none), mixing.mix_sources(none), byte_bpe.encode(none, ranks), language_model.score(none, model), personal_data.personal_spans(none)):
        assert df.count() == 0
