"""Mix documents from overlapping sources to target weights.

Documents with the same set of sources form one pattern. Each pattern offers
its words once at no cost and again at a higher one, as repetition teaches
less. A minimum-cost flow from patterns to sources fills the sources' targets.
Each pattern's share is then taken document by document in a seeded order, so
that a rerun takes the same ones.

Only sums per pattern and source reach the driver, never rows of documents.
Null texts have no words and add none. A missing source is a source of its
own. Rows that share an id are taken together. An empty table gives an empty
result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.checkpoints import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
MOST_BROADCAST = 100_000  # patterns, of some hundred bytes each


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted of each source: SHARE of all by weight, at most PASSES times a source's size.

    Weights repeat over the sources in order, a missing one last. What a full
    source can't take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    targets, rest, left = {}, SHARE * sum(sizes.values()), set(order)
    while left:
        each = rest / sum(weight[s] for s in left)
        full = {s for s in left if each * weight[s] > PASSES * sizes[s]}
        if not full:
            return targets | {s: each * weight[s] for s in left}
        targets |= {s: float(PASSES * sizes[s]) for s in full}
        rest -= sum(PASSES * sizes[s] for s in full)
        left -= full
    return targets


def route(patterns: list[tuple[tuple, int]], targets: dict[str | None, float]) -> dict[tuple, dict[str | None, int]]:
    """Minimum-cost flow of words from patterns (sources, size) to the sources' targets.

    The nth pass over a pattern costs n - 1 a word. Repeatedly sends as much as
    fits along the cheapest path, which may take words back from a source.
    """
    start, end = ("start",), ("end",)
    edges: dict[tuple, dict[tuple, list]] = {start: {}, end: {}}

    def join(a: tuple, b: tuple, room: int, cost: int) -> None:
        edges.setdefault(a, {})[b] = [room, cost]
        edges.setdefault(b, {}).setdefault(a, [0, -cost])

    for sources, size in patterns:
        for n in range(PASSES):
            join(start, ("pass", n, sources), size, n)
            join(("pass", n, sources), ("pattern", sources), size, 0)
        for s in sources:
            join(("pattern", sources), ("source", s), PASSES * size, 0)
    for s, wanted in targets.items():
        join(("source", s), end, round(wanted), 0)
    height = dict.fromkeys(edges, 0)
    while True:
        best, back, number = {start: 0}, {}, 0
        queue: list = [(0, 0, start)]
        while queue:
            cost, _, node = heapq.heappop(queue)
            if cost > best[node]:
                continue
            for to, (room, price) in edges[node].items():
                total = cost + price + height[node] - height[to]
                if room > 0 and total < best.get(to, float("inf")):
                    best[to], back[to], number = total, node, number + 1
                    heapq.heappush(queue, (total, number, to))
        if end not in best:
            break
        far = max(best.values())
        for node in height:
            height[node] += best.get(node, far)
        path, node = [], end
        while node != start:
            path.append((back[node], node))
            node = back[node]
        sent = min(edges[a][b][0] for a, b in path)
        for a, b in path:
            edges[a][b][0] -= sent
            edges[b][a][0] += sent
    return {sources: {s: edges[("source", s)][("pattern", sources)][0] for s in sources} for sources, _ in patterns}


def _attach(rows: DataFrame, table: list[tuple], schema: str) -> DataFrame:
    """Join a row per pattern; sent to all executors as long as it is small."""
    few = rows.sparkSession.createDataFrame(table, schema)
    return rows.join(F.broadcast(few) if len(table) <= MOST_BROADCAST else few, "key")


def _cuts(rows: DataFrame, rest: dict[str, int]) -> dict[str, tuple[int, float]]:
    """Per pattern, the draw up to which documents add up to ``rest`` words, and the part taken at that draw.

    Two rounds of sums over bins of draws: all of them, then those of the bin
    where the sum is reached.
    """
    low, need, part, width = dict.fromkeys(rest, 0), dict(rest), dict.fromkeys(rest, 0.0), BINS
    for _ in range(2):
        state = [(k, low[k], need[k]) for k in rest]
        placed = _attach(rows, state, "key string, low long, need long").withColumn("bin", F.floor((F.col("draw") - F.col("low")) / width))
        bins = placed.filter((F.col("bin") >= 0) & (F.col("bin") < BINS)).groupBy("key", "bin").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
        hit = bins.withColumn("upto", upto).filter("upto > need").groupBy("key").agg(F.min_by(F.struct("bin", "words", "upto"), "bin").alias("cut"))
        for key, cut in hit.collect():
            low[key] += cut.bin * width
            need[key] -= cut.upto - cut.words
            part[key] = need[key] / cut.words
        width //= BINS
    return {k: (low[k], part[k]) for k in rest}


def mix(documents: DataFrame, sources: Column) -> DataFrame:
    """doc_id, size, its sources with their sizes and targets, words taken, and taken over size.

    ``sources`` is an array of the sources that a document belongs to. The last
    document of a pattern is taken in part, so that targets are met.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id")), F.lit(BINS * BINS))
    rows = documents.select("doc_id", size.alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"), draw.alias("draw"))
    rows = materialize(rows.withColumn("key", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})))

    patterns = [(r.key, tuple(r.sources), int(r.words)) for r in rows.groupBy("key").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()]
    sizes: dict[str | None, int] = {}
    for _, names, words in patterns:
        for s in names:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes) if sum(sizes.values()) else dict.fromkeys(sizes, 0.0)
    flows = route([(names, words) for _, names, words in patterns], targets)
    taken = {key: sum(flows[names].values()) for key, names, _ in patterns}
    full = {key: taken[key] // words if words else 0 for key, _, words in patterns}
    cuts = _cuts(rows, {key: taken[key] - full[key] * words for key, _, words in patterns}) if patterns else {}
    plan = [(key, full[key], *cuts[key], [sizes[s] for s in names], [float(targets[s]) for s in names]) for key, names, _ in patterns]
    last = F.when(F.col("draw") < F.col("cut"), 1.0).when(F.col("draw") == F.col("cut"), F.col("part")).otherwise(0.0)
    rows = _attach(rows, plan, "key string, passes long, cut long, part double, source_sizes array<long>, targets array<double>")
    rows = rows.withColumn("times", F.least(F.col("passes") + last, F.lit(float(PASSES))))
    return rows.select("doc_id", "size", "sources", "source_sizes", "targets", F.round(F.col("times") * F.col("size")).cast("long").alias("taken"), "times")
