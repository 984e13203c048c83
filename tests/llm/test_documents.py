"""The corpus queries over whole tables, against plain Python readings of what each returns."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from touchline.llm import byte_bpe, chat, language_model, mixing, near_duplicates, personal_data, secrets, top_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def docs(folder):
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text", "source"])
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in table.to_pylist()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same_rows(found, expected):
    assert Counter(map(tuple, found)) == Counter(expected)


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def listed(text, kinds):
    """The matches of each kind that pass its test, and all of them in order."""
    found = [[m.span() for m in re.finditer(pattern, text) if passes(m)] for pattern, passes in kinds]
    spans = sorted((a, k, b) for k, spans in enumerate(found) for a, b in spans)
    return found, spans


def test_personal_data(spark, folder, docs):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = []
    for doc_id, text, _ in docs:
        found, spans = listed(text, kinds.values())
        expected.append((doc_id, *map(len, found), sha256(",".join(f"{list(kinds)[k]}:{a}:{b}" for a, k, b in spans))))
    same_rows([r[:6] for r in personal_data.personal_data(spark, folder).collect()], expected)


def test_secrets(spark, folder, docs):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {
        "assign": (assign, lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    expected = []
    for doc_id, text, _ in docs:
        found, spans = listed(text, kinds.values())
        expected.append((doc_id, *map(len, found), sha256(",".join(f"{list(kinds)[k]}:{a}:{b}" for a, k, b in spans))))
    same_rows([r[:5] for r in secrets.secrets_in_documents(spark, folder).collect()], expected)


def test_token_digests(spark, folder, docs):
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    expected = []
    for doc_id, text, _ in docs:
        ids = encoder.encode_ordinary(text)
        expected.append((doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text)))
    same_rows(byte_bpe.encoded_documents(spark, folder).collect(), expected)


def test_duplicate_documents(spark, folder, docs):
    sets, holders, label = [], defaultdict(list), list(range(len(docs)))
    for i, (_, text, _) in enumerate(docs):
        words = WORD.findall(text.translate(LOWER))
        sets.append({tuple(words[k : k + 2]) for k in range(max(len(words) - 1, 1))} if words else set())
        common = Counter(j for s in sets[i] for j in holders[s])
        for s in sets[i]:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if c == old else c for c in label]
    smallest, ids = {}, [d[0] for d in docs]
    for c, doc_id in zip(label, ids, strict=True):
        if doc_id is not None:
            smallest[c] = min(smallest.get(c, doc_id), doc_id)
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_duplicates.duplicate_documents(spark, folder).collect()}
    repeated = {i for i, n in Counter(ids).items() if n > 1} | {None}
    for c, doc_id, own in zip(label, ids, sets, strict=True):
        if doc_id not in repeated and smallest[c] not in repeated:
            assert found[doc_id, len(own)] == (smallest[c], smallest[c] == doc_id)


def test_nearest_embeddings(spark, folder):
    rows = pq.read_table(os.path.join(folder, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist()
    whole = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(r["vec_id"], r["embedding"]) for r in rows if r["vec_id"] is not None and whole(r["embedding"])]
    ids, vectors = np.array([i for i, _ in rows]), np.floor(64 * np.array([v for _, v in rows], float))
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        best = sorted((-int(s), int(i)) for s, i in zip(vectors @ vectors[q], ids, strict=True) if i != ids[q])[:20]
        expected += [(int(ids[q]), n, i, -s) for n, (s, i) in enumerate(best, 1)]
    same_rows(top_scores.nearest_embeddings(spark, folder).collect(), expected)


def test_mixed_documents(spark, folder, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share > 3 * sizes[s]}
        if not full:
            target |= {s: weights[s] * share for s in free}
            break
        target |= {s: 3 * sizes[s] for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    found = mixing.mixed_documents(spark, folder).collect()
    own = {}
    for doc_id, text, source in docs:
        own.setdefault((doc_id, len(WORD.findall(text))), set()).add((sizes[source], round(target[source], 3)))
    assert len(found) == len(docs)
    assert all((r.source_size, round(r.target, 3)) in own[r.doc_id, r.size] and r.taken <= 3 * r.size for r in found)


def test_scored_documents(spark, folder, docs):
    tokens = [(i, zlib.crc32(str(i).encode()) % 5 == 1 if i is not None else False, [*WORD.findall(t.translate(LOWER)), None]) for i, t, _ in docs]
    seen = Counter(w for _, held, words in tokens if not held for w in words)
    total = sum(seen.values())
    base = lambda words: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
    found = language_model.scored_documents(spark, folder).collect()
    expected = [(i, held, len(w), sum(x in seen for x in w), total, f"{base(w):.4f}") for i, held, w in tokens]
    same_rows([(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, f"{r.base_score:.4f}") for r in found], expected)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_conversation_digests(spark, folder):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    turns = defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "conversations.parquet")).to_pylist():
        turns[r["conv_id"]].append((-1 if r["turn"] is None else r["turn"], r["role"] or "", r["text"] or ""))
    expected = []
    for conv_id, rows in turns.items():
        rows.sort()
        learned = "".join(t for _, r, t in rows if r == "assistant")
        expected.append((conv_id, len(rows), sha256("".join(f"{r}\n{t}\n" for _, r, t in rows)), len(learned), sha256(learned)))
    conversations = spark.read.parquet(os.path.join(folder, "conversations.parquet"))
    found = chat.conversation_digests(chat.format_turns(conversations, ranks), ranks).collect()
    same_rows([r[:5] for r in found], expected)
