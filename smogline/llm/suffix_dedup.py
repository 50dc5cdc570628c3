"""Remove every byte that lies in a long string found elsewhere in the corpus.

All texts, as UTF-8, are searched for strings of ``LENGTH`` bytes that start at
two places or more, in one document or several; matches never cross documents.

The search orders suffixes by a difference cover. Only suffixes at cover
positions (remainders ``COVER`` modulo ``PERIOD``, whose differences give every
remainder) are sorted at first. A suffix's name is a hash that is composed from
the names of its parts, so the recursion on names needs no further sort:

1. The cover suffixes' short prefixes are sorted by name across the cluster.
   Any two equal strings contain one such pair at the same distance.
2. Prefixes that have an equal neighbour are named again at a length that
   reaches over the next whole period. An equal neighbour here settles all
   strings that start within the period.
3. The remaining suffixes near a match, which are those at its ends, are merged
   into the order by their full prefix and compared with their neighbours. For
   a settled period, one copy takes part for all.

Null and empty texts have no bytes and lose none. Repeated rows are copies of
each other like any others. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.exchange import Answers, among, ask, counted, in_groups, packets, settle, shared
from smogline.llm.hashing import Slices, pieces, text_buffer

LENGTH = 200
PERIOD, COVER = 133, (0, 9, 10, 12, 26, 30, 67, 74, 82, 109, 114, 120)
PREFIX = LENGTH - PERIOD + 1
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def _cover(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any [start, end)."""
    if not len(start):
        return np.zeros(size, bool)
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0


class _Run:
    """The suffixes of a run of documents; ``told`` says which prefixes and periods have an equal."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.size, self.hash = len(data), Slices(data)
        long = np.flatnonzero(np.diff(starts) >= LENGTH)
        periods = -(-np.diff(starts)[long] // PERIOD)
        text = np.repeat(long, periods)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
        at = ((starts[text] + nth * PERIOD)[:, None] + np.array(COVER)).ravel()
        text = np.repeat(text, len(COVER))
        fits = at + PREFIX <= starts[text + 1]
        self.at, text = at[fits], text[fits]
        self.begin, self.end = starts[text], starts[text + 1]

    def prefixes(self, mask: np.uint64) -> np.ndarray:
        return self.hash.names(self.at, self.at + PREFIX) & mask

    def match(self, told: Answers, mask: np.uint64) -> _Run:
        """Keep the cover suffixes whose prefix has an equal."""
        hit = among(self.prefixes(mask), told.names(0))
        self.at, self.begin, self.end = self.at[hit], self.begin[hit], self.end[hit]
        return self

    def periods(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and name of the text over which all strings of the next period reach."""
        full = self.at + LENGTH <= self.end
        at = self.at[full]
        end = np.minimum(at + PERIOD + LENGTH - 1, self.end[full])
        return at, end, self.hash.names(at, end)

    def strings(self, told: Answers) -> tuple[np.ndarray, np.ndarray]:
        """Which positions start a string that is settled, and which one still to be compared."""
        at, end, names = self.periods()
        equal = among(names, told.names(1))
        settled = _cover(self.size, at[equal], end[equal] - LENGTH + 1)
        low, high = np.maximum(self.at - PERIOD + 1, self.begin), np.minimum(self.at, self.end - LENGTH) + 1
        some = low < high
        return settled, _cover(self.size, low[some], high[some]) & ~settled

    def compare(self, at: np.ndarray) -> np.ndarray:
        return self.hash.names(at, at + LENGTH)


def _runs(documents: pa.Table):
    data, starts = text_buffer(documents["text"])
    for i, j in pieces(starts):
        yield i, j, data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _remaining(docs: pa.Table, told: Answers, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings to merge: the unsettled ones, and one copy of each settled period on loan."""
    lead = told.names(1)[told.extra(1, np.uint8) == 1]
    taken, asked, lent = np.zeros(len(lead), bool), [], []
    for _, _, data, starts in _runs(docs):
        run = _Run(data, starts).match(told, mask)
        _, rest = run.strings(told)
        at, end, names = run.periods()
        mine = np.flatnonzero(among(names, lead))
        which, first = np.unique(np.searchsorted(lead, names[mine]), return_index=True)
        first = mine[first[~taken[which]]]
        taken[which] = True
        loan = _cover(run.size, at[first], end[first] - LENGTH + 1) & ~rest
        asked.append(run.compare(np.flatnonzero(rest)))
        lent.append(run.compare(np.flatnonzero(loan)))
    asked = _joined(asked)
    names, extra = counted(np.concatenate([asked, *lent]))
    asked.sort()
    return names, extra | (~among(names, asked) * np.uint8(2))


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, the bytes kept and their SHA-256."""
    groups, ranges, mask = in_groups(documents)

    def send_prefixes(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        return packets(grp, 0, ranges, *counted(_joined([_Run(d, s).prefixes(mask) for _, _, d, s in _runs(docs)])))

    def send_periods(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        found = [_Run(d, s).match(told, mask).periods()[2] for _, _, d, s in _runs(docs)]
        return packets(grp, 1, ranges, *counted(_joined(found)))

    def send_strings(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        return packets(grp, 2, ranges, *_remaining(docs, told, mask))

    def cut(grp: int, docs: pa.Table, told: Answers) -> pa.Table:
        equal, out = told.names(2), []
        for i, j, data, starts in _runs(docs):
            run = _Run(data, starts).match(told, mask)
            gone, rest = run.strings(told)
            rest = np.flatnonzero(rest)
            gone[rest[among(run.compare(rest), equal)]] = True
            gone = np.flatnonzero(gone)
            gone = _cover(run.size, gone, gone + LENGTH)
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            inside = starts[:-1][np.diff(starts) > 0]
            first[inside] = gone[inside]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[starts] for x in (gone, first))
            for k in range(j - i):
                text = data[starts[k] : starts[k + 1]]
                if removed[k + 1] > removed[k]:
                    text = text[~gone[starts[k] : starts[k + 1]]]
                kept = text.tobytes()
                out.append((int(starts[k + 1] - starts[k]), int(removed[k + 1] - removed[k]), int(spans[k + 1] - spans[k]), kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        return pa.table([docs["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    prefixes = settle(ask(groups, None, send_prefixes), shared)
    periods = settle(ask(groups, prefixes, send_periods), partial(shared, leaders=True))
    known = prefixes.unionByName(periods)
    strings = settle(ask(groups, known, send_strings), shared)
    return ask(groups, known.unionByName(strings), cut, RESULT)
