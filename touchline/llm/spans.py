"""Finding pattern matches with their places in a text, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters before a match that count as its surroundings; matches no further apart form a list.
CONTEXT = 48


def pattern_matches(docs: DataFrame, patterns: dict[str, str], words: dict[str, str] | None = None) -> DataFrame:
    """All leftmost non-overlapping matches of each pattern in every row of ``docs`` (doc_id, text).

    Returns row (a number of the input row), doc_id, text_key (a hash of the
    text), kind (position in ``patterns``), start and end in characters, found
    and named: whether the kind's ``words`` (a pattern in lower case) occur
    shortly before the match or before an earlier one of the same list.  A row
    without matches has one result with a null kind.

    Splitting a text at the matches leaves the gaps between them; running sums
    over gaps and matches give the places, so the work is linear in the text.
    """

    def matches_of(kind: int, name: str, pattern: str) -> Column:
        named = lambda gap: F.lower(F.substring(gap, -CONTEXT, CONTEXT)).rlike(words[name]) if words else F.lit(False)
        pairs = F.arrays_zip(
            F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found")
        )
        described = F.transform(pairs, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("n"), F.length(x["gap"]).alias("gap"),
            named(x["gap"]).alias("named"), x["found"].alias("found"),
        ))
        return F.when(F.col("text").rlike(pattern), F.filter(described, lambda x: x["found"].isNotNull()))

    nothing = F.array().cast("array<struct<kind:int,n:int,gap:int,named:boolean,found:string>>")
    numbered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = numbered.select(
        "row", "doc_id", F.xxhash64("text").alias("text_key"),
        F.explode_outer(F.concat(*(F.coalesce(matches_of(i, *kind), nothing) for i, kind in enumerate(patterns.items())))).alias("match"),
    )
    so_far = Window.partitionBy("row", "match.kind").orderBy("match.n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.length("match.found")).over(so_far)
    last = lambda condition: F.coalesce(F.max(F.when(condition, F.col("match.n"))).over(so_far), F.lit(-1))
    named = last(F.col("match.named")) >= F.greatest(last(F.col("match.gap") >= CONTEXT), F.lit(0))
    return (
        rows.repartition("row").withColumns({"end": end, "named": named})
        .select(
            "row", "doc_id", "text_key", "match.kind", (F.col("end") - F.length("match.found")).alias("start"), "end",
            "match.found", "named",
        )
    )


def span_lists(spans: DataFrame, kinds: list[str], base: list[str]) -> DataFrame:
    """One row for each input row: its spans as text, a digest of those of the ``base`` kinds, and their counts.

    ``spans`` are rows of :func:`pattern_matches` with a column valid.
    """
    valid = F.col("valid") & F.col("kind").isNotNull()
    listed = F.array_sort(F.collect_list(F.when(valid, F.struct("start", "kind", "end"))))
    counts = [F.count_if(valid & (F.col("kind") == kinds.index(k))).alias(f"n_{k}") for k in base]
    by_row = spans.groupBy("row", "doc_id").agg(*counts, listed.alias("listed"))

    def written(items: Column) -> Column:
        names = F.array(*map(F.lit, kinds))
        return F.array_join(
            F.transform(items, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
        )

    of_base = F.filter("listed", lambda x: x["kind"].isin([kinds.index(k) for k in base]))
    return by_row.select(
        "doc_id", *(f"n_{k}" for k in base), F.sha2(written(of_base), 256).alias("base_sha256"), written(F.col("listed")).alias("spans")
    )
