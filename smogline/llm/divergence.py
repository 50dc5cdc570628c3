"""Audit how far the sources of each language differ in their words.

Every source of a language, and the language as a whole, is a column of counts
over the language's vocabulary: the terms that at least ``LEAST_DOCUMENTS`` of
its documents hold. The vocabulary is put in an order that brings equal counts
together, so each column becomes a few runs. Two columns are compared run by
run: where their run boundaries are merged, both counts are constant, and the
divergence of one term times the run's length is that of all of them.

A term's share of a column is ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``
with the column's sum N and V terms; two shares differ by
``floor((p - q)**2 / (p + q))``. All of it is exact integer arithmetic.

Terms are runs of letters and of signs beyond ASCII, with A-Z as a-z. A missing
text, language or source counts as an empty one. Repeated rows count as often as
they occur. A source without terms is compared like any other; an empty table
gives an empty result. Texts of any length are split a few megabytes at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.checkpoints import materialize
from smogline.llm.terms import LETTERS, terms

LEAST_DOCUMENTS = 10
TOP = 10  # terms to report for a source
SCALE_STEPS, STEP = 3, 1000  # 10**9, in steps that keep a division of 64-bit integers exact
MOST_HELD = 500_000  # terms that a task sums up before it hands them on
MOST_CELLS = 4_000_000  # counts that a task compares at once

Group = tuple[str, str]


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, n_docs and n of each term in each source; the empty term stands for the source itself."""
    text = F.col("text").cast("string").cast("binary")
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[Group, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        added = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (docs, counts) in held.items():
                n = len(docs)
                columns = [pa.array([lang] * n), pa.array([source] * n), pa.array(docs, pa.binary()), pa.array(docs.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([counts[t] for t in docs], pa.int64())], names=["lang", "source", "term", "n_docs", "n"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                docs, counts = held[lang, source]
                own = {b""}
                for some in terms(text, LETTERS):
                    counts.update(some)
                    own.update(some)
                docs.update(own)
                added += len(own)
                if added > MOST_HELD and (added := sum(len(docs) for docs, _ in held.values())) > MOST_HELD // 2:
                    yield from summed()
                    held.clear()
                    added = 0
        yield from summed()

    found = rows.mapInArrow(run, "lang string, source string, term binary, n_docs long, n long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), digit by digit so that nothing overflows."""
    whole = total + 2 * terms
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, whole)
        share = share * STEP + digits
    return share + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Runs:
    """A column of counts as runs of equal ones: where each begins, its count and its share."""

    def __init__(self, column: np.ndarray, total: int, terms: int):
        self.start = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
        self.count = column[self.start]
        self.share = shares(self.count, total, terms)

    def at(self, start: np.ndarray) -> np.ndarray:
        """The run that holds each place."""
        return np.searchsorted(self.start, start, "right") - 1


class Language:
    """What the executors need to know of a language: its sources with their sums, and the number of its terms."""

    def __init__(self) -> None:
        self.sources: list[str] = []
        self.totals: list[int] = []
        self.terms = 0


def compare_block(language: Language, counts: list[list[dict]], terms: list[str]) -> tuple[dict[tuple[int, int], int], dict[int, list[tuple[int, str]]]]:
    """For a stretch of the vocabulary: the divergence of each pair of sources, and each source's most distinctive terms."""
    place = {s: k for k, s in enumerate(language.sources)}
    table = np.zeros((len(place) + 1, len(terms)), np.int64)
    owner = np.repeat(np.arange(len(terms)), [len(c) for c in counts])
    flat = [x for c in counts for x in c]
    table[[place[x["source"]] for x in flat], owner] = [x["n"] for x in flat]
    table[-1] = table.sum(axis=0)
    columns = [Runs(column, total, language.terms) for column, total in zip(table, [*language.totals, sum(language.totals)], strict=True)]

    pairs = {}
    for a, first in enumerate(columns[:-1]):
        for b, second in enumerate(columns[a + 1 : -1], a + 1):
            start = np.union1d(first.start, second.start)
            length = np.diff(start, append=len(terms))
            pairs[a, b] = int((apart(first.share[first.at(start)], second.share[second.at(start)]) * length).sum())

    best, whole = {}, columns[-1]
    for a, own in enumerate(columns[:-1]):
        start = np.union1d(own.start, whole.start)
        mine, all_of = own.at(start), whole.at(start)
        p, q = own.share[mine], whole.share[all_of]
        value = np.repeat(np.where((own.count[mine] > 0) & (p > q), apart(p, q), -1), np.diff(start, append=len(terms)))
        least = max(0, int(np.partition(value, -TOP)[-TOP])) if len(value) > TOP else 0
        some = np.flatnonzero(value >= least)
        best[a] = heapq.nsmallest(TOP, zip((-value[some]).tolist(), (terms[i] for i in some.tolist()), strict=True))
    return pairs, best


def compare_sources(documents: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` has the divergence from each other source of the language,
    part ``term`` the ``TOP`` terms that are most typical of the source against
    its language as a whole. Only one row per source of a language reaches the
    driver, fewer than the result has.
    """
    spark = documents.sparkSession
    counts = materialize(count_terms(documents))
    vocabulary = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    vocabulary = materialize(vocabulary.filter(F.col("n_docs") >= LEAST_DOCUMENTS).drop("n_docs"))

    totals = vocabulary.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
    languages: defaultdict[str, Language] = defaultdict(Language)
    for row in groups.orderBy("lang", "source").collect():
        languages[row.lang].sources.append(row.source)
        languages[row.lang].totals.append(row.n or 0)
    for row in vocabulary.groupBy("lang").count().collect():
        languages[row.lang].terms = row["count"]
    shared = spark.sparkContext.broadcast(dict(languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter = Counter()
        best: defaultdict[Group, list] = defaultdict(list)
        for batch in batches:
            names = batch.column("lang").to_pylist()
            at = 0
            while at < len(names):
                lang = names[at]
                known = shared.value[lang]
                end = at + max(1, MOST_CELLS // (len(known.sources) + 1))
                end = next((i for i in range(at, min(end, len(names))) if names[i] != lang), min(end, len(names)))
                part = batch.slice(at, end - at)
                sums, top = compare_block(known, part.column("counts").to_pylist(), part.column("term").to_pylist())
                for (a, b), value in sums.items():
                    pairs[lang, known.sources[a], known.sources[b]] += value
                for a, found in top.items():
                    best[lang, known.sources[a]] = heapq.nsmallest(TOP, best[lang, known.sources[a]] + found)
                at = end
        rows = [(lang, x, "pair", y, value) for (lang, a, b), value in pairs.items() for x, y in ((a, b), (b, a))]
        rows += [(*group, "term", term, -value) for group, found in best.items() for value, term in found]
        if rows:
            kinds = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["lang", "source", "part", "item", "value"])

    ordered = vocabulary.sortWithinPartitions("lang", "counts", "term")  # each task has its share of the vocabulary already
    found = ordered.mapInArrow(run, "lang string, source string, part string, item string, value long")
    without = [(lang, a, "pair", b, 0) for lang, known in languages.items() if not known.terms for a in known.sources for b in known.sources if a != b]
    found = found.union(spark.createDataFrame(without, found.schema)).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).filter(f"part = 'pair' or rank <= {TOP}")
