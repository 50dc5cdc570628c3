"""Fingerprint documents as Merkle trees, to compare them without their texts.

A text's sections are its lines; a section's paragraphs are its sentences, cut
at ``PARAGRAPH`` characters. A paragraph's hash is a leaf, a section's hash
covers its leaves, and the root covers the sections. Equal roots mean equal
texts; where roots differ, the sections and leaves that differ show where.

Everything is a column expression. A null text counts as empty; an empty text
has one section without leaves. Repeated rows get equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.line_rules import let

PARAGRAPH = 64
LEAF = rf"[^.!?]{{1,{PARAGRAPH}}}[.!?]*\x20*|[.!?]+\x20*"
BLOCK_BYTES = 1_000_000
MOST_BLOCKS = 10_000


def tree(text: Column) -> Column:
    """sections: array of (hash, leaves) for a text."""

    def section(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), lambda p: F.xxhash64(p))
        return let(leaves, lambda x: F.struct(F.xxhash64(F.size(x), x).alias("hash"), x.alias("leaves")))

    return F.transform(F.split(text, "\n", -1), section)


def root(sections: Column) -> Column:
    return F.sha2(F.array_join(F.transform(sections, lambda s: F.hex(s.hash)), ","), 256)


def fingerprint(sections: Column) -> Column:
    """The tree as text: the root, then each section's leaves, six digits each."""
    digits = F.transform(sections, lambda s: F.array_join(F.transform(s.leaves, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(6))), ""))
    return F.concat(root(sections), F.lit(":"), F.array_join(digits, "/"))


def leaves(sections: Column) -> Column:
    """The distinct leaves of a tree."""
    return F.array_distinct(F.flatten(sections.leaves))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct leaves that two trees have in common, 0 to 1; 1 for two empty ones."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)


def changed_sections(sections: Column, other: Column) -> Column:
    """Numbers of the sections that the other tree lacks: where an edit took place."""
    known = other.hash
    numbered = F.transform(sections, lambda s, i: F.when(~F.array_contains(known, s.hash), i))
    return F.array_compact(numbered)


def with_next(documents: DataFrame, *more: tuple[str, Column]) -> DataFrame:
    """doc_id, text and next_text: the text of the next id, after the last that of the first id.

    Ids are cut into blocks at their quantiles; each block also gets the first
    row of the block after it, so no order over the whole table is needed.
    Rows without an id come before the others. ``more`` columns are computed
    from text once, and carried over as next_<name> too.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = min(int(size // BLOCK_BYTES) + 1, MOST_BLOCKS)
    shares = [i / blocks for i in range(blocks)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 20 * blocks + 10_000)).first()[0] or []))
    if cuts:
        cuts[0] = min(cuts[0], rows.agg(F.min("doc_id")).first()[0])
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    steps = [1 << k for k in reversed(range(max(1, len(cuts)).bit_length()))]
    block = F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.coalesce(F.get(bounds, at + step) <= F.col("doc_id"), F.lit(False)), at + step).otherwise(at)
    )
    own = F.struct(F.col("block"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("block") - 1, F.lit(max(1, len(cuts)))).alias("block"), F.lit(True).alias("guest"))
    first = F.coalesce(F.col("doc_id") == F.get(bounds, F.col("block")), F.lit(not cuts))
    placed = rows.withColumn("block", block).withColumn("at", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    placed = placed.select("doc_id", "text", "at.block", "at.guest")  # plain columns, so that all windows share one shuffle
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    found = placed.withColumn("next_text", F.lead("text").over(order))
    for name, value in more:
        found = found.withColumn(name, value).withColumn(f"next_{name}", F.lead(name).over(order))
    return found.filter(~F.col("guest")).drop("block", "guest")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, whose second half comes from the next document."""
    rows = with_next(documents, ("sections", tree(F.col("text"))))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "sections", "next_sections", edited.alias("edited"))
    rows = rows.withColumn("edited_sections", tree(F.col("edited")))
    own = leaves(F.col("sections"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sections")).alias("fingerprint"),
        fingerprint(F.col("edited_sections")).alias("edited_fingerprint"),
        likeness(own, leaves(F.col("edited_sections"))).alias("near_edited"),
        likeness(own, leaves(F.col("next_sections"))).alias("near_next"),
        changed_sections(F.col("sections"), F.col("edited_sections")).alias("changed_sections"),
    )
