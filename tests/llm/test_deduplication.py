"""Deduplication against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from smogline.llm.anchor_dedup import remove_repeated_passages
from smogline.llm.near_dedup import group_near_duplicates
from smogline.llm.suffix_dedup import remove_repeated_strings

LAST = 2**63
WORD = r"[^\x20\x09-\x0D]+"


def rows_of(docs) -> list[tuple[int, str]]:
    return [(LAST if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]


def test_repeated_passages(docs, none):
    texts = [(i, re.findall(WORD, t)) for i, t in rows_of(docs)]
    first: dict[tuple, int] = {}
    for i, w in texts:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), LAST))
    want = Counter()
    for i, w in texts:
        gone = {x for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for x in range(k, k + 13)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = Counter((LAST if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect())
    assert got == want and sum(k[2] for k in want) > 100
    assert remove_repeated_passages(none).count() == 0


def test_repeated_strings(docs, none):
    texts = [(i, t.encode()) for i, t in rows_of(docs)]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        want[i, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeated_strings(docs).collect()
    assert Counter((LAST if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
    assert remove_repeated_strings(none).count() == 0


def test_near_duplicates(docs, none):
    sets = []
    for i, t in rows_of(docs.filter("doc_id is not null")):
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets.append((i, {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()))
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = group_near_duplicates(docs).filter("doc_id is not null").collect()
    # an id that stands on two rows has one group here, but may have two there
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id != 5} == {(i, len(s), group[i]) for i, s in sets if i != 5}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert group_near_duplicates(none).count() == 0


def test_groups_larger_than_a_block(spark, monkeypatch):
    """Copies close to the first one, a chain that drifts away from it, and a group within reach of neither."""
    from smogline.llm import near_dedup

    monkeypatch.setattr(near_dedup, "SMALL", 20)
    monkeypatch.setattr(near_dedup, "DEPTH", 1)
    base = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    rows += [(100 + i, " ".join(base[12 * i :] + [f"more{k}" for k in range(12 * i)])) for i in range(20)]
    rows += [(200 + i, " ".join(f"far{k}" for k in range(i, 300))) for i in range(30)]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 200 else 200 for i, _ in rows}
