"""Remove word passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. A word goes if a window that covers
it also starts in a document with a smaller id. Shorter windows ("anchors") are
hashed only at cover positions: word positions whose remainder modulo
``PERIOD`` is in ``COVER``. The differences of ``COVER`` give every remainder,
so two equal windows, wherever they start, hold an equal anchor that is at a
cover position in both. Only windows around a shared anchor are then compared
in full, for all documents at once.

Null texts have no words. Rows without an id count as later than all others.
Rows that share an id don't remove each other's words. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.exchange import Answers, among, ask, counted, in_groups, pack, packets, settle, shared, unpack
from smogline.llm.hashing import Slices, pieces, text_buffer, windows, words

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
LAST = np.iinfo(np.int64).max


def _ids(documents: pa.Table) -> np.ndarray:
    return documents["doc_id"].fill_null(LAST).to_numpy()


class _Words:
    """Names of the windows of a run of documents."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        begin, end, first = words(data, starts)
        self.names, self.first = Slices(data).names(begin, end), first
        self.doc = np.repeat(np.arange(len(starts) - 1), np.diff(first))
        self.left = first[self.doc + 1] - np.arange(len(begin))

    def full(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a whole window starts, and the windows' names."""
        names = windows(self.names, size)
        at = np.flatnonzero(self.left[: len(names)] >= size)
        return at, names[at]

    def anchors(self, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        at, names = self.full(ANCHOR)
        cover = np.isin(np.arange(PERIOD), COVER)[(at - self.first[self.doc[at]]) % PERIOD]
        return at[cover], names[cover] & mask

    def near(self, known: np.ndarray, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a known anchor at a cover position."""
        at, names = self.anchors(mask)
        mark = np.zeros(len(self.names) + 1, np.int32)
        hits = at[among(names, known)]
        np.add.at(mark, np.maximum(hits - PERIOD + 1, self.first[self.doc[hits]]), 1)
        np.add.at(mark, hits + 1, -1)
        at, names = self.full(WINDOW)
        keep = np.cumsum(mark)[at] > 0
        return at[keep], names[keep]


def _runs(documents: pa.Table):
    data, starts = text_buffer(documents["text"])
    for i, j in pieces(starts):
        yield i, j, data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]


def _earliest(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct name with its smallest id."""
    order = np.lexsort((ids, names))
    names, ids = names[order], ids[order]
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    return names[new], ids[new]


def _near_windows(documents: pa.Table, told: Answers, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    ids, known, names, owners = _ids(documents), told.names(0), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, _, data, starts in _runs(documents):
        run = _Words(data, starts)
        at, found = run.near(known, mask)
        names.append(found)
        owners.append(ids[i + run.doc[at]])
    return _earliest(np.concatenate(names), np.concatenate(owners))


def _earlier(rows: list[tuple]) -> list[tuple]:
    """Tell each group which of its windows another group holds in an earlier document."""
    sent, ids = [unpack(r[2]) for r in rows], [np.frombuffer(r[3], np.int64) for r in rows]
    names, least = _earliest(np.concatenate(sent), np.concatenate(ids))
    out = []
    for (grp, step, _, _), mine, own in zip(rows, sent, ids, strict=True):
        best = least[np.searchsorted(names, mine)]
        if (less := best < own).any():
            out.append((grp, step, pack(mine[less]), best[less].tobytes()))
    return out


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text (words joined by one space) and its SHA-256."""
    groups, ranges, mask = in_groups(documents)

    def send_anchors(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        found = [_Words(data, starts).anchors(mask)[1] for _, _, data, starts in _runs(docs)]
        return packets(grp, 0, ranges, *counted(np.concatenate([np.zeros(0, np.uint64), *found])))

    def send_windows(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        return packets(grp, 1, ranges, *_near_windows(docs, told, mask))

    def cut(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        own, least = _near_windows(docs, told, mask)
        earlier, best = told.names(1), told.extra(1, np.int64)
        least = least.copy()
        least[np.searchsorted(own, earlier)] = best
        ids, known, out = _ids(docs), told.names(0), []
        for i, j, data, starts in _runs(docs):
            run = _Words(data, starts)
            at, names = run.near(known, mask)
            gone = at[least[np.searchsorted(own, names)] < ids[i + run.doc[at]]] if len(at) else at
            mark = np.zeros(len(run.names) + WINDOW + 1, np.int32)
            mark[gone] += 1
            mark[gone + WINDOW] -= 1
            keep, raw = np.cumsum(mark)[: len(run.names)] == 0, data.tobytes()
            removed = np.concatenate(([0], np.cumsum(~keep)))[run.first]
            for k in range(j - i):
                a, b = int(run.first[k]), int(run.first[k + 1])
                text, n = raw[starts[k] : starts[k + 1]].split(), int(removed[k + 1] - removed[k])
                if n:
                    text = [w for w, kept in zip(text, keep[a:b].tolist(), strict=True) if kept]
                kept_text = b" ".join(text)
                out.append((b - a, n, kept_text.decode(), hashlib.sha256(kept_text).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.table([docs["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    anchors = settle(ask(groups, None, send_anchors), shared)
    earlier = settle(ask(groups, anchors, send_windows), _earlier)
    return ask(groups, anchors.unionByName(earlier), cut, RESULT)
