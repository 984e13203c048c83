"""Secrets in texts: known forms, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, are counted on labelled samples.  A long token is a secret if
its log-likelihood ratio per character is above a threshold.  All work is
done by SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import pattern_matches, span_lists
from touchline.sources.tables import read_table

_ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": _ASSIGN + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
BASE = ["assign", "access", "hex"]
#: What the model of ordinary strings learns from: the characters of "random", so that it knows dates, paths and numbers too.
ORDINARY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{6,40}+(?![A-Za-z0-9+/_-])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Nats per character above which a token counts as random.
THRESHOLD = 1.0
#: Texts that ordinary identifiers are taken from, and strings of each label, at most.
SAMPLE_TEXTS, SAMPLE_STRINGS = 2_000, 20_000


def _transitions(token: Column) -> Column:
    """The places of a token's neighbouring characters in a square table of the alphabet; others are skipped."""
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.greatest(F.length(token) - 1, F.lit(1)))
    known = F.filter(steps, lambda i: (at(i) >= 0) & (at(i + 1) >= 0) & (i < F.length(token)))
    return F.transform(known, lambda i: at(i) * len(ALPHABET) + at(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all transitions, from ``samples`` (token, random: 1 or 0).

    What comes to the driver is a count for each pair of characters.  Pairs
    that random strings lack still get the chance of an even draw, and pairs
    that identifiers lack get that of their second character alone.
    """
    size = len(ALPHABET)
    counted = samples.where("token is not null").select("random", F.explode(_transitions(F.col("token"))).alias("pair"))
    counts = {0: [0] * size**2, 1: [0] * size**2}
    for label, pair, n in counted.groupBy("random", "pair").count().collect():
        counts[label][pair] = n
    plain = [sum(counts[0][i::size]) + 0.5 for i in range(size)]
    out = []
    for first in range(size):
        random, ordinary = (counts[c][first * size : (first + 1) * size] for c in (1, 0))
        for i in range(size):
            drawn = (random[i] + 50) / (sum(random) + 50 * size)
            out.append(math.log(drawn / ((ordinary[i] + plain[i] / sum(plain)) / (sum(ordinary) + 1))))
    return out


def randomness(token: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a token's transitions; null for a token without any."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    steps = _transitions(token)
    total = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.element_at(table, i + 1))
    return F.when(F.length(token) > 1, total / F.length(token))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """token and random: values in the known forms of secrets, and the long words, numbers and paths outside them.

    Both come from at most ``SAMPLE_TEXTS`` texts of each sort, chosen by hash.
    As prose has few names with digits, each ordinary string also stands in one
    made with a date and a number.
    """
    forms = "|".join(PATTERNS[k] for k in ("access", "hex"))
    by_hash = F.xxhash64("doc_id", F.lit(9))
    texts = docs.select("doc_id", "text").where("text is not null")
    secret = texts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(forms), F.lit(0))).alias("token"))
    secret = secret.orderBy(by_hash, "token").limit(SAMPLE_STRINGS).select("token", F.lit(1).alias("random"))
    chosen = F.broadcast(texts.select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(SAMPLE_TEXTS))
    known = "|".join(f"(?:{PATTERNS[k]})" for k in BASE)
    plain = texts.join(chosen, "doc_id").select(
        "doc_id", F.explode(F.regexp_extract_all(F.regexp_replace("text", known, " "), F.lit(ORDINARY), F.lit(0))).alias("token")
    )
    plain = plain.orderBy(F.xxhash64("token"), "doc_id").limit(SAMPLE_STRINGS)
    draw = lambda n, seed: F.pmod(F.xxhash64("token", F.lit(seed)), F.lit(n)).cast("int")
    mark = F.get(F.array(*map(F.lit, "-_/")), draw(3, 1))
    day = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), draw(20_000, 2)), "yyyy-MM-dd")
    named = F.replace(F.concat_ws("-", "token", day, draw(10_000, 3).cast("string"), "token"), F.lit("-"), mark)
    plain = plain.select(F.explode(F.array("token", named)).alias("token"), F.lit(0).alias("random"))
    return secret.unionByName(plain)


def secret_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Rows of :func:`pattern_matches` for secrets, and whether each is ``valid``.

    Null and empty texts have no matches; repeated rows are searched each.
    """
    found, kind = F.col("found"), F.col("kind")
    value = F.regexp_replace(found, "^" + _ASSIGN, "")
    valid = (
        F.when(kind == 0, F.length(value) >= 8).when(kind == 1, F.length(found) >= 16).when(kind == 2, True)
        .otherwise(randomness(found, ratios) > THRESHOLD)
    )
    return pattern_matches(docs, PATTERNS).withColumn("valid", F.coalesce(valid, F.lit(False)))


def without_secrets(docs: DataFrame, ratios: list[float], mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns stay as they are."""
    spans = secret_spans(docs, ratios).where("valid").select("doc_id", "text_key", "start", "end").distinct()
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    listed = spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    listed = listed.withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("text_key", "_text_key")
    n = F.size("_spans")
    reached = lambda i: F.when(i > 0, F.array_max(F.slice("_spans.end", F.lit(1), i))).otherwise(F.lit(0))
    kept = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(
        reached(i).alias("begin"), F.when(i < n, F.get("_spans.start", i)).otherwise(F.length("text")).alias("until")
    ))
    kept = F.filter(kept, lambda x: (x["until"] >= x["begin"]))
    cleaned = F.array_join(F.transform(kept, lambda x: F.substring("text", x["begin"] + 1, x["until"] - x["begin"])), mark)
    joined = docs.join(listed, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (key == F.col("_text_key")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cleaned)).select(*docs.columns)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, all spans, and a digest of the known forms."""
    docs = read_table(spark, folder, "documents")
    return span_lists(secret_spans(docs, train(labelled_strings(docs))), list(PATTERNS), BASE)
