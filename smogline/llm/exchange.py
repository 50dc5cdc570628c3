"""Find names that several groups of documents share, without joining rows.

Documents are dealt into groups of a few megabytes. Each group sends its
distinct 64-bit names, sorted and packed, to the ranges they fall in; each
range compares the names of all groups and answers each with what it has to
know. A name that a third of all documents hold thus arrives once a group, not
once a row, and no range or group grows with the most common name.

All rounds of one plan read the same shuffled documents, so the texts cross
the network once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 6_000_000
PACKET = "part int, grp int, step int, names binary, extra binary"


def pack(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as differences, byte plane by plane without the empty high planes."""
    steps = np.diff(values, prepend=np.uint64(0))
    planes = steps.view(np.uint8).reshape(-1, 8).T
    used = int(np.flatnonzero(planes.any(axis=1)).max(initial=-1)) + 1
    return bytes([used]) + planes[:used].tobytes() + len(values).to_bytes(8, "little")


def unpack(packed: bytes) -> np.ndarray:
    used, n = packed[0], int.from_bytes(packed[-8:], "little")
    steps = np.zeros((n, 8), np.uint8)
    steps[:, :used] = np.frombuffer(packed, np.uint8, used * n, 1).reshape(used, n).T
    return np.cumsum(steps.reshape(-1).view(np.uint64), dtype=np.uint64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``known``."""
    if not len(known) or not len(values):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def in_groups(documents: DataFrame) -> tuple[DataFrame, int, np.uint64]:
    """doc_id, text and ``grp``; how many ranges suit the table's size; and a mask for names that only narrow a search.

    The mask keeps so many high bits that about one name in 256 or fewer has a
    chance equal, at any size of the table.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    spread = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(groups)).cast("int")
    bits = min(64, int(size).bit_length() + 8)
    return rows.withColumn("grp", spread), groups // 4 + 1, np.uint64(2**64 - 2 ** (64 - bits))


def packets(grp: int, step: int, ranges: int, names: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """One row per range for ascending ``names``; ``extra`` goes along, aligned."""
    width = 2**64 // ranges + 1
    cuts = np.searchsorted(names, np.array([width * i for i in range(1, ranges)], np.uint64))
    edges = [0, *cuts.tolist(), len(names)]
    rows = [
        (i, grp, step, pack(names[a:b]), b"" if extra is None else np.ascontiguousarray(extra[a:b]).tobytes())
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
        if b > a
    ]
    return packet_table(rows)


def packet_table(rows: Iterable[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table({n: pa.array(c, k) for n, c, k in zip(("part", "grp", "step", "names", "extra"), columns, kinds, strict=True)})


class Answers:
    """What the ranges told one group, by step."""

    def __init__(self, table: pa.Table):
        self.rows = sorted(zip(*(table[c].to_pylist() for c in ("step", "part", "names", "extra")), strict=True))

    def names(self, step: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(unpack(n) for s, _, n, _ in self.rows if s == step)])

    def extra(self, step: int, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for s, _, _, x in self.rows if s == step)])


def ask(groups: DataFrame, answers: DataFrame | None, work: Callable[[int, pa.Table, Answers], pa.Table], schema: str = PACKET) -> DataFrame:
    """Run ``work(grp, documents, answers)`` on each group."""
    if answers is None:

        def alone(key: tuple, documents: pa.Table) -> pa.Table:
            return work(key[0].as_py(), documents, Answers(packet_table([])))

        return groups.groupBy("grp").applyInArrow(alone, schema)

    def both(key: tuple, documents: pa.Table, told: pa.Table) -> pa.Table:
        return work(key[0].as_py(), documents, Answers(told))

    return groups.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(both, schema)


def settle(asked: DataFrame, work: Callable[[list[tuple]], list[tuple]]) -> DataFrame:
    """Run ``work`` on each range's packets (grp, step, names, extra) in order of grp."""

    def one(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("grp", "step", "names", "extra")), strict=True))
        return packet_table((key[0].as_py(), *row) for row in work(rows))

    return asked.groupBy("part").applyInArrow(one, PACKET)


def shared(rows: list[tuple], leaders: bool = False) -> list[tuple]:
    """Answer each group with those of its names that occur twice or more in all.

    ``extra`` holds a byte per name: bit 1 where the group has the name more
    than once, bit 2 where it only lends the name and wants no answer. In the
    answer, if ``leaders``, it is 1 for the first group that holds the name.
    """
    sent = [unpack(r[2]) for r in rows]
    extra = [np.frombuffer(r[3], np.uint8) for r in rows]
    twice = [(x & 1).astype(bool) for x in extra]
    every = np.concatenate([*sent, *(s[t] for s, t in zip(sent, twice, strict=True))])
    every.sort()
    common = np.unique(every[1:][every[1:] == every[:-1]])
    new = np.ones(len(common), bool)
    out = []
    for (grp, step, _, _), names, bits in zip(rows, sent, extra, strict=True):
        names = names[bits < 2]
        if len(mine := names[among(names, common)]):
            at = np.searchsorted(common, mine)
            out.append((grp, step, pack(mine), new[at].astype(np.uint8).tobytes() if leaders else b""))
            new[at] = False
    return out


def counted(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names, ascending, and a byte each: 1 where it occurs more than once."""
    values, n = np.unique(names, return_counts=True)
    return values, (n > 1).astype(np.uint8)
