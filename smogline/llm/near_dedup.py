"""Group near-duplicate documents by a chosen-path similarity join.

A document's set holds its word shingles; two documents are linked when the
sets' Jaccard similarity is at least a given one, and groups are what links
connect. Equal sets count as one from the start.

The search grows several independent trees. At each node, the sets branch by
the minwise values at ``BRANCHES`` positions that the node's path chooses, so
that sets stay together about as often as they are similar. Branching ends
where a node has at most ``SMALL`` sets; these are compared exhaustively by
their sketches. A pair at a threshold of 85 % misses one tree with 3 %
probability, one at 80 % with 6 %; there are as many trees as it takes to miss
all of them with less than ``MISSED``. Nodes that don't get small, as their sets are too
alike, are compared block by block, first with one member of theirs.

What the sketches connect is a superset of the links but for that. Each such
cluster is then compared on full sets, so every link is exact.

Documents without words or text have an empty set and are linked with nothing.
Rows that share an id are separate rows with one id. Rows without an id never
stand for others, and form groups of their own without an id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.checkpoints import materialize
from smogline.llm.batches import free_memory
from smogline.llm.hashing import pieces, text_buffer
from smogline.llm.shingles import VALUES, shingles, sketches

SIZE = 3  # words of a shingle, unless given
SIMILARITY = 85  # per cent, unless given
BRANCHES, DEPTH, MISSED = 2, 8, 4e-5
SMALL = 2_000  # sets that a task compares with one another
BYTES = 4_000  # of a text whose full set takes as much room as a sketch, about
LINKS = "a long, b long"


def stars(ids: np.ndarray, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """(id, smallest id of its group) for rows that ``linked(i)``, a mask over the rows after i, connects."""
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        for other in np.unique(group[i + 1 :][linked(i)]):
            if other != group[i]:
                group[group == other] = group[i]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return [(a, b) for a, b in zip(ids.tolist(), least[group].tolist(), strict=True) if a != b]


def _by_group(rows: DataFrame, compare: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Run ``compare`` on the rows of each value of ``grp``; a task holds one group at a time."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, last = [], None
        for batch in batches:
            grp = batch.column("grp").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(grp)) + 1).tolist(), len(grp)]
            for i, j in zip(edges, edges[1:], strict=False):
                if held and grp[i] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(i, j - i))
                last = grp[i]
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            if len(table) > 1 and (found := compare(table)):
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
        free_memory()

    return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(run, LINKS)


def _connected(rows: DataFrame, key: str, compare: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that connect what ``compare`` finds alike among the rows of each ``key``.

    ``load`` says how much of a task's room a row takes, ``n`` is that of all rows of
    the key and ``pivot`` their smallest id. A key above ``SMALL`` is cut into
    blocks, each of which also gets the pivot. Rows connected with the pivot need no
    further comparison among themselves; only the others meet all blocks. A group of
    near copies thus costs as much as it has rows.
    """
    block = F.xxhash64("id")

    def blocks(n: str) -> Column:
        return F.ceil(2 * F.col(n) / SMALL).cast("int")

    parts = F.when(F.col("n") <= SMALL, 1).otherwise(blocks("n"))
    at = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(block, parts).cast("int")))
    links = materialize(_by_group(rows.withColumn("grp", F.explode(F.transform(at, lambda j: F.xxhash64(key, j)))), compare))

    settled = links.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.lit(True).alias("settled")).distinct()
    many = rows.filter(F.col("n") > SMALL).join(settled, ["id", "pivot"], "left")
    many = many.withColumn("open", F.col("settled").isNull() & (F.col("id") != F.col("pivot"))).drop("settled")
    left = materialize(many.filter("open").groupBy(key).agg(F.sum("load").alias("n_open")))
    if left.isEmpty():
        return links
    mine, other = F.pmod(block, blocks("n_open")).cast("int"), F.pmod(block, blocks("n")).cast("int")
    met = F.transform(F.sequence(F.lit(0), blocks("n_open") - 1), lambda i: F.xxhash64(key, i, other))
    meets = F.transform(F.sequence(F.lit(0), blocks("n") - 1), lambda j: F.xxhash64(key, mine, j))
    grp = F.explode(F.when(F.col("open"), F.array_union(met, meets)).otherwise(met))
    return links.union(_by_group(many.join(left, key).withColumn("grp", grp).drop("open", "n_open"), compare))


def _branch(rows: DataFrame) -> DataFrame:
    """Move sets to the nodes below theirs, one for each position that the node chooses."""

    def below(k: int) -> Column:
        position = F.pmod(F.xxhash64("node", F.lit(k)), F.lit(VALUES)).cast("int")
        return F.xxhash64("node", F.lit(k), F.substring("minwise", 4 * position + 1, F.lit(4)))

    return rows.withColumn("node", F.explode(F.array(*map(below, range(BRANCHES)))))


def trees(similarity: int) -> int:
    """How many trees it takes to find pairs of this similarity, in per cent."""
    apart = (1 - similarity / 100) / (similarity / 100)  # a pair leaves a whole tree with probability apart**BRANCHES
    return math.ceil(math.log(MISSED) / (BRANCHES * math.log(apart))) if apart else 1


def _alike(table: pa.Table, similarity: int) -> list[tuple[int, int]]:
    """Connect the sets of a node whose sketches are alike, give or take four standard deviations."""
    share = similarity / 100
    least = np.frombuffer(b"".join(table["minwise"].to_pylist()), np.uint32).reshape(-1, VALUES)
    size, enough = table["n_shingles"].to_numpy(), share * VALUES - 4 * math.sqrt(share * (1 - share) * VALUES)

    def linked(i: int) -> np.ndarray:
        rest = size[i + 1 :]
        near = 100 * np.minimum(size[i], rest) >= similarity * np.maximum(size[i], rest)
        return near & ((least[i + 1 :] == least[i]).sum(axis=1) >= enough)

    return stars(table["id"].to_numpy(), linked)


def _similar(table: pa.Table, words: int, similarity: int) -> list[tuple[int, int]]:
    """Connect the documents of a cluster whose full sets are similar enough."""
    data, starts = text_buffer(table["text"])
    parts = [shingles(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], words) for i, j in pieces(starts)]
    names, first = np.concatenate([n for n, _ in parts]), np.cumsum([0, *(x for _, f in parts for x in np.diff(f))])
    values, place = np.unique(names, return_inverse=True)
    size, mine = np.diff(first), np.zeros(len(values), bool)

    def linked(i: int) -> np.ndarray:
        mine[:] = False
        mine[place[first[i] : first[i + 1]]] = True
        both = np.add.reduceat(mine[place[first[i + 1] :]], first[i + 1 : -1] - first[i + 1], dtype=np.int64)
        return 100 * both >= similarity * (size[i] + size[i + 1 :] - both)

    return stars(table["id"].to_numpy(), linked)


def connect(links: DataFrame) -> DataFrame:
    """(a, b): each linked id with the smallest id that it is connected to, unless that is itself.

    Alternates between handing each node's larger and smaller neighbours to its
    smallest one, until nothing changes.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = materialize(small.select("a", F.col("low").alias("b")).union(small.filter("b != low").select("b", "low")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now


def group_near_duplicates(documents: DataFrame, words: int = SIZE, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id of its group) and kept (whether that is its own).

    Shingles have ``words`` words; ``similarity`` is in per cent, over 50.
    """
    if not 50 < similarity <= 100:
        raise ValueError(f"similarity must be over 50 and at most 100 per cent, not {similarity}")
    sketched = materialize(sketches(documents, words))
    sets = sketched.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    sets = sets.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("minwise").alias("minwise"))

    rows = sets.select("id", "n_shingles", "minwise", F.explode(F.array(*(F.lit(t).cast("long") for t in range(trees(similarity))))).alias("node"))
    small = None
    for depth in range(1, DEPTH + 1):
        rows = _branch(rows)
        counts = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).filter("n > 1")
        rows = materialize(rows.join(counts, "node"))
        done = rows if depth == DEPTH else rows.filter(F.col("n") <= SMALL)
        small = done if small is None else small.union(done)
        rows = rows.filter(F.col("n") > SMALL).drop("n", "pivot")
        if rows.isEmpty():
            break
    clusters = connect(_connected(small.withColumn("load", F.lit(1.0)), "node", partial(_alike, similarity=similarity)))

    members = clusters.select(F.col("a").alias("id"), F.col("b").alias("pivot"))
    members = members.union(clusters.select("b", "b").distinct())
    load = F.greatest(F.lit(1.0), F.octet_length("text") / BYTES)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).withColumn("load", load)
    members = members.join(texts.drop("text").join(members, "id").groupBy("pivot").agg(F.sum("load").alias("n")), "pivot")
    near = materialize(texts.join(members, "id").withColumn("cluster", F.col("pivot")))
    links = connect(_connected(near, "cluster", partial(_similar, words=words, similarity=similarity))).select(F.col("a").alias("least"), F.col("b").alias("component"))

    ids = sketched.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("least")).join(links, "least", "left")
    ids = ids.select("set_a", "set_b", F.coalesce("component", "least").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = sketched.drop("minwise").join(ids, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
