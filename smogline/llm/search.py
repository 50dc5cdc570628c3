"""Rank all documents for each item of a query set by the terms they share.

Only the items' own terms matter, so each document shrinks to its bag: how often
it holds each of those terms, and its length class m. Documents with equal bags
score alike for every item. They are brought together by a hash and compared in
full, each distinct bag is scored once, and the documents with the ``TOP``
smallest ids stand for it, as no others can be among an item's ``TOP``.

A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for N documents
with a term at all, df of which hold this one. With n terms in a document and L in
all of them, ``m = 25 + (75 * n * N) div L``; a term that occurs tf times adds
``weight * ((10**9 * tf) div (1000 * tf + 8 * m))`` for each time the item has it.

Terms are runs of letters, digits and signs beyond ASCII, with A-Z as a-z. A missing
or empty text has none, so it is never found. Texts of one item id count as one
item, equal ones once. Items are taken in blocks, each of which reads the documents
once, so that the memory needed doesn't grow with their number.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.checkpoints import materialize
from smogline.llm.terms import LETTERS_AND_DIGITS, terms

TOP = 10
BLOCK_ITEMS, BLOCK_TERMS = 2_000, 500_000  # of the query set at a time, a larger item by itself
MOST_CELLS = 200_000  # scores that a task has in memory
N_DOCUMENTS, N_TERMS = -1, -2  # stand for terms where these sums are counted
PAIR = np.dtype([("term", "<u4"), ("tf", "<u4")])


def item_blocks(items: DataFrame) -> Iterator[dict[int, Counter]]:
    """The terms of each item, for some items at a time."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    block: dict[int, Counter] = {}
    held, last = 0, None
    for row in rows.distinct().orderBy("item_id", "text").toLocalIterator():
        found = Counter(chain.from_iterable(terms(row.text.encode(), LETTERS_AND_DIGITS)))
        if block and row.item_id != last and (len(block) >= BLOCK_ITEMS or held + len(found) > BLOCK_TERMS):
            yield block
            block, held = {}, 0
        if found:
            block.setdefault(row.item_id, Counter()).update(found)
            held, last = held + len(found), row.item_id
    if block:
        yield block


def bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n and bag of each document with terms; besides, rows with a term and df, summed up by task."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = shared.value, Counter()
        for batch in batches:
            lengths, packed = [], []
            for text in batch.column("text"):
                counts: Counter = Counter()
                for some in terms(text.as_py(), LETTERS_AND_DIGITS):
                    counts.update(some)
                bag = np.array(sorted((known[t], tf) for t, tf in counts.items() if t in known), PAIR)
                sums.update(bag["term"].tolist())
                lengths.append(counts.total())
                packed.append(bag.tobytes())
            sums[N_DOCUMENTS] += sum(map(bool, lengths))
            sums[N_TERMS] += sum(lengths)
            none = pa.nulls(len(packed), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary()), none, none], names=names)
        none = pa.nulls(len(sums), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(sums), pa.binary()), pa.array(sums, pa.int64()), pa.array(sums.values(), pa.int64())], names=names)

    names = ["doc_id", "n", "bag", "term", "df"]
    return rows.mapInArrow(run, "doc_id long, n long, bag binary, term long, df long")


class Scorer:
    """Scores of bags for a block of items."""

    def __init__(self, items: dict[int, Counter], vocabulary: dict[bytes, int], n_documents: int, df: dict[int, int]):
        self.items = list(items)
        self.weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        uses = sorted((vocabulary[t], k, times) for k, found in enumerate(items.values()) for t, times in found.items())
        self.item, self.times = np.array([u[1] for u in uses]), np.array([u[2] for u in uses])
        self.first = np.searchsorted([u[0] for u in uses], np.arange(len(vocabulary) + 1))

    def scores(self, packed: list[bytes], m: np.ndarray) -> np.ndarray:
        """A row of scores per bag, a column per item; sums stay far below 2**53, where doubles are exact."""
        bag = np.frombuffer(b"".join(packed), PAIR)
        owner, tf = np.repeat(np.arange(len(packed)), [len(p) // PAIR.itemsize for p in packed]), bag["tf"].astype(np.int64)
        value = self.weight[bag["term"]] * (10**9 * tf // (1000 * tf + 8 * m[owner]))
        first, count = self.first[bag["term"]], self.first[bag["term"] + 1] - self.first[bag["term"]]
        use = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(owner, count) * len(self.items) + self.item[use]
        sums = np.bincount(cell, np.repeat(value, count) * self.times[use], len(packed) * len(self.items))
        return sums.reshape(len(packed), -1).astype(np.int64)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of these bags for each item."""
        found: list[list[tuple[int, int]]] = [[] for _ in self.items]  # (score downwards, doc_id)
        least = np.ones(len(self.items), np.int64)  # that a document needs
        step = max(TOP, MOST_CELLS // len(self.items))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                scores, members = self.scores(batch.column("bag").to_pylist(), batch.column("m").to_numpy()), batch.column("members").to_pylist()
                if len(scores) > TOP:
                    least = np.maximum(least, np.partition(scores, -TOP, axis=0)[-TOP])
                some, items = np.nonzero(scores >= least)
                for row, k, score in zip(some.tolist(), items.tolist(), scores[some, items].tolist(), strict=True):
                    found[k] += [(-score, doc) for doc in members[row]]
                for k in np.unique(items).tolist():
                    found[k] = heapq.nsmallest(TOP, found[k])
                    if len(found[k]) == TOP:
                        least[k] = max(least[k], -found[k][-1][0])
        rows = [(item, doc, -score) for item, docs in zip(self.items, found, strict=True) for score, doc in docs]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["item_id", "doc_id", "score"])


def search_block(documents: DataFrame, items: dict[int, Counter]) -> DataFrame:
    """item_id, doc_id and score of the best documents, up to ``TOP`` for each item and task."""
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*items.values())))}
    rows = materialize(bags(documents, vocabulary))
    sums = {r.term: r.df for r in rows.filter("term is not null").groupBy("term").agg(F.sum("df").alias("df")).collect()}
    n_documents, n_terms = sums.pop(N_DOCUMENTS, 0), sums.pop(N_TERMS, 0)

    m = (25 + F.expr(f"cast(75 * n as decimal(38, 0)) * {n_documents} div {max(1, n_terms)}")).cast("long")
    found = rows.filter("length(bag) > 0 and doc_id is not null").select("doc_id", "bag", m.alias("m"), F.xxhash64("bag").alias("hash"))
    alike = ["hash", "m", "bag"]
    first = found.withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))).filter(f"place <= {TOP}")
    classes = first.groupBy(*alike).agg(F.collect_list("doc_id").alias("members"))
    shared = documents.sparkSession.sparkContext.broadcast(Scorer(items, vocabulary, n_documents, sums))
    return classes.select("bag", "m", "members").mapInArrow(lambda batches: shared.value.best(batches), "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``TOP`` documents with a score, equal ones by doc_id."""
    found = None
    for block in item_blocks(items):
        best = search_block(documents, block)
        found = best if found is None else found.union(best)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(f"rank <= {TOP}").select("item_id", "rank", "doc_id", "score")
