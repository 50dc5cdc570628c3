"""Sets of word shingles as sketches: size, name and minwise values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import free_memory
from smogline.llm.hashing import LOWER, Slices, mix, pieces, text_buffer, windows, words

VALUES = 64
SEEDS = np.random.default_rng(2).integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LENGTH_MARK = np.uint64(0x5851F42D4C957F2D)


def shingles(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of each text's distinct shingles, ascending, and where each text's begin (one more than texts).

    Letters A-Z count as a-z. A text with fewer words than ``size`` has its
    whole sequence as one shingle; one without words has none.
    """
    begin, end, first = words(data, starts)
    names = Slices(LOWER[data]).names(begin, end)
    doc, n = np.repeat(np.arange(len(starts) - 1), np.diff(first)), np.diff(first)
    full = windows(names, size)
    at = np.flatnonzero(first[doc[: len(full)] + 1] - np.arange(len(full)) >= size)
    found, owner = [full[at]], [doc[at]]
    for few in range(1, size):
        short = np.flatnonzero(n == few)
        if len(short):
            found.append(mix(windows(names, few)[first[short]] + LENGTH_MARK * np.uint64(few)))
            owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(starts)))


def sketch_texts(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of shingles, a 128-bit name of the set, and VALUES minwise values for each text."""
    data, starts = text_buffer(column)
    count, name, least = np.zeros(len(column), np.int64), np.zeros((len(column), 2), np.uint64), np.zeros((len(column), VALUES), np.uint32)
    for i, j in pieces(starts):
        found, first = shingles(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], size)
        count[i:j] = np.diff(first)
        some = np.flatnonzero(np.diff(first))
        if not len(some):
            continue
        at = first[some]
        for k in range(2):
            name[i + some, k] = np.add.reduceat(mix(found + SEEDS[k]), at)
        for k, seed in enumerate(SEEDS):
            least[i + some, k] = np.minimum.reduceat(found * seed, at) >> np.uint64(32)
    return count, name, least


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_name (two longs) and minwise (VALUES unsigned 32-bit integers) of each document."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, name, least = sketch_texts(batch.column("text"), size)
            name = name.view(np.int64)
            columns = [batch.column("doc_id"), pa.array(count), pa.array(name[:, 0]), pa.array(name[:, 1]), pa.array([x.tobytes() for x in least], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "minwise"])
        free_memory()

    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, minwise binary")
