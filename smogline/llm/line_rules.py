"""Clean documents line by line, then reject those that lose too much.

Each line is judged on its own: lines that look like navigation, symbols or
shouting, and boilerplate phrases, are removed. What is left decides about the
document. Everything is a column expression, so it runs inside the scan.

A null text has no words and fails. Lines and texts of any length are judged whole.
Repeated rows give equal results, an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
MAX_LOST = 0.3  # share of the characters

#: A line is navigation when it begins with three separated items of at most 60 characters.
NAVIGATION = r"^(?:[^|»>•]{1,60}[|»>•]){3}"
#: Punctuation: runs of symbols or exclamation marks after the words.
NOISE = r"(?:[#*$%&<>]{2,}|!{2,})"
BOILERPLATE = (
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies|"
    r"click here|subscribe to|sign up for|log ?in|lorem ipsum|powered by|permission is hereby granted|licensed under)\b"
)
PHRASE_WORDS = 40  # a longer line may mention such a phrase in passing


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(all_words: Column) -> Column:
    """Words inside windows of three words that occur twice or more in the text."""

    def twice(placed: Column) -> Column:
        def equal(x: Column, other: Column) -> Column:
            return F.coalesce(x.h == other.h, F.lit(False))

        found = F.filter(placed, lambda x, i: equal(x, F.get(placed, i - 1)) | equal(x, F.get(placed, i + 1)))
        return F.array_sort(F.transform(found, lambda x: x.i))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(placed, twice), covered)).otherwise(0)

    windows = F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)))
    return let(F.slice(windows, 1, F.greatest(F.size(all_words) - 2, F.lit(0))), count)


def bad_line(line: Column) -> Column:
    """Whether a line is navigation, noise or boilerplate rather than prose."""
    noise = F.regexp_count(line, F.lit(NOISE))
    n_words = F.regexp_count(line, F.lit(SPACE)) + 1
    return line.rlike(NAVIGATION) | (noise * 4 > n_words) | (F.lower(line).rlike(BOILERPLATE) & (n_words <= PHRASE_WORDS))


def clean_lines(documents: DataFrame) -> DataFrame:
    """Add the counts, ``clean_text`` (the lines that passed), ``base_failed`` and ``kept``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.split(text, "\n", -1)
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    found = documents.select(
        "doc_id",
        counts.alias("counts"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(F.filter(lines, lambda x: x.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda x: ~bad_line(x)), "\n").alias("clean_text"),
        F.length(text).alias("size"),
    )
    n, repeated = F.col("counts.n").cast("long"), F.col("counts.repeated").cast("long")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)
    lost = 1 - F.length("clean_text") / F.greatest(F.col("size"), F.lit(1))
    return found.select(
        "doc_id",
        n.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (lost <= MAX_LOST)).alias("kept"),
        lost.alias("lost"),
        "clean_text",
    )
