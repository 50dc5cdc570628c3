"""Label the language of each word, and so of each span and document.

A model holds, per language, how likely each group of three bytes is within a
word, and which scripts the language uses. The scripts of a word narrow its
candidate languages; a Viterbi path over the word scores, with a penalty for
each switch, then gives spans of one language. A document's language is that
of most of its letters.

The model learns from about ``TRAIN_ROWS`` labelled documents a language, drawn by a
hash and none of them over ``TRAIN_CHARS`` characters. Documents without a letter, without words or without text are
``und`` with score 0; so is everything if there are no labelled rows. Texts of any length are labelled whole. Repeated rows give
equal results, an empty table an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import held_out, per_document
from smogline.llm.hashing import LOWER, pieces, words

TRAIN_ROWS, TRAIN_CHARS = 1_000, 100_000
MOST_CELLS = 4_000_000  # bytes times languages that are scored at once
TABLE = 1 << 16
SWITCH = 12.0
UNKNOWN = "und"

#: Lead bytes of UTF-8 by script; bit 0 is Latin.
SCRIPTS = ((0x41, 0x5B), (0x61, 0x7B), (0xC3, 0xCA)), ((0xCD, 0xD0),), ((0xD0, 0xD5),), ((0xD6, 0xD8),), ((0xD8, 0xDC),), ((0xE0, 0xE1),), ((0xE3, 0xEA),), ((0xEA, 0xEE),)
SCRIPT = np.zeros(256, np.uint8)
for _bit, _ranges in enumerate(SCRIPTS):
    for _low, _high in _ranges:
        SCRIPT[_low:_high] |= 1 << _bit


@dataclass
class Model:
    languages: list[str]
    scripts: np.ndarray  # bits of the scripts each language uses
    table: np.ndarray  # log-likelihood by bucket of three bytes and language


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each byte; the end counts as spaces."""
    x = np.concatenate((LOWER[data], [32, 32])).astype(np.uint32)
    x = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
    return (x >> 16).astype(np.int32)


def _bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    raw = [b"" if t is None else t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw], dtype=np.int64)))


def learn_languages(documents: DataFrame) -> Model:
    """Fit a model on labelled documents that aren't held out. One task counts for each language."""
    rows = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), "doc_id")
    rows = rows.filter(~held_out() & F.col("lang").isNotNull() & (F.length("text") <= TRAIN_CHARS))
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(TRAIN_ROWS << 20) / F.count("*")).alias("share")))
    drawn = rows.join(share, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= F.col("share")).select("lang", "text")

    def count(table: pa.Table) -> pa.Table:
        counts, seen = np.zeros(TABLE, np.int64), np.zeros(256, np.int64)
        for text in table["text"]:
            data, _ = _bytes([text.as_py() + "\n"])
            counts += np.bincount(_buckets(data), minlength=TABLE)
            seen += np.bincount(SCRIPT[data], minlength=256)
        scripts = sum(1 << b for b in range(8) if seen[1 << b] > 0.01 * max(1, seen[1:].sum()))
        return pa.table({"lang": table["lang"][:1], "scripts": pa.array([scripts], pa.int32()), "counts": pa.array([counts.astype(np.int32).tobytes()], pa.binary())})

    found = sorted(drawn.groupBy("lang").applyInArrow(count, "lang string, scripts int, counts binary").collect())
    counts = np.full((TABLE, len(found)), 0.5)
    for k, row in enumerate(found):
        counts[:, k] += np.frombuffer(row.counts, np.int32)
    return Model([r.lang for r in found], np.array([r.scripts for r in found], np.uint8), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def word_scores(model: Model, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language; those whose scripts don't fit are ruled out."""
    sums = np.zeros((len(data) + 1, len(model.languages)), np.float32)
    values = model.table[_buckets(data)]
    values -= values.mean(axis=1, keepdims=True)
    np.cumsum(values, axis=0, out=sums[1:])
    scores = sums[end] - sums[begin]
    used = np.bitwise_or.reduceat(SCRIPT[data], begin)
    fits = (used[:, None] & ~model.scripts) == 0
    scores[~fits & fits.any(axis=1)[:, None]] -= 1000
    return scores


def best_path(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Viterbi labels of all words; ``first`` has each document's first word. Documents advance together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, longest = first[:-1][order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    back = np.zeros(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = start[:n] + t, best[:n]
        if t:
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top] - SWITCH
            back[at] = np.where(now >= switched[:, None], same, top[:, None])
            now = np.maximum(now, switched[:, None])
        best[:n] = now + scores[at]
    label = best.argmax(axis=1)
    out = np.zeros(len(scores), np.int16)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        out[at] = label[:n]
        label[:n] = back[at, label[:n]]
    return out


def spans(labels: np.ndarray) -> list[tuple[int, int, int]]:
    """(first word, end, label) of each run of equal labels."""
    cut = np.flatnonzero(np.diff(labels)) + 1
    edges = [0, *cut.tolist(), len(labels)] if len(labels) else [0]
    return [(a, b, int(labels[a])) for a, b in zip(edges, edges[1:], strict=False)]


def scores_of(model: Model, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Scores of all words, worked out for some of them at a time."""
    out, step, i = [], max(1, MOST_CELLS // len(model.languages)), 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + step, "right")))
        low, high = begin[i], end[j - 1]
        out.append(word_scores(model, data[low:high], begin[i:j] - low, end[i:j] - low))
        i = j
    return np.concatenate(out)


def label_texts(model: Model, texts: list[str | None]) -> dict[str, list]:
    """lang_pred, score and spans (as first word, number of words, language) of each text."""
    data, starts = _bytes(texts)
    out: dict[str, list] = {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts), "spans": [[] for _ in texts]}
    letters = np.concatenate(([0], np.cumsum((LOWER[data] >= 0x61) & (LOWER[data] <= 0x7A))))[starts]
    for i, j in pieces(starts, max(1, MOST_CELLS // max(1, len(model.languages)))):
        begin, end, first = words(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        if not model.languages or not len(begin):
            continue
        scores = scores_of(model, data[starts[i] : starts[j]], begin, end)
        labels, size = best_path(scores, first), (end - begin).astype(np.float64)
        for k, (a, b) in enumerate(zip(first, first[1:], strict=False), i):
            if a == b or (letters[k] == letters[k + 1] and not any(map(str.isalpha, texts[k]))):
                continue
            share = np.bincount(labels[a:b], size[a:b], len(model.languages)) / size[a:b].sum()
            best = int(share.argmax())
            rest = np.delete(scores[a:b].sum(axis=0, dtype=np.float64), best)
            margin = scores[a:b, best].sum(dtype=np.float64) - rest.max(initial=-50.0) if share[best] == 1 else 50.0
            out["lang_pred"][k] = model.languages[best]
            out["score"][k] = float(share[best] / (1 + np.exp(-np.clip(margin / 4, -50, 50))))
            out["spans"][k] = [{"first": x, "words": y - x, "lang": model.languages[z]} for x, y, z in spans(labels[a:b])]
    return out


def identify_languages(documents: DataFrame, model: Model | None = None, carry: bool = False) -> DataFrame:
    """doc_id, held_out, lang_pred, score and spans of every document; with ``carry``, its whole row too."""
    shared = documents.sparkSession.sparkContext.broadcast(model or learn_languages(documents))
    schema = "lang_pred string, score double, spans array<struct<first long, words long, lang string>>"
    return per_document(documents, schema, lambda texts: label_texts(shared.value, texts), carry)
