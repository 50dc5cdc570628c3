"""Run a function on documents a few megabytes at a time, and pick training rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogline.llm.hashing import pieces, text_buffer

BATCH_BYTES = 2_000_000


def free_memory() -> None:
    """Give back what Arrow and the C library keep for later, so that an idle Python worker leaves its room to others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):  # glibc has it
        trim(0)


def held_out() -> Column:
    """The quarter of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def draw(documents: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, never over twice as many, the same ones for the same table."""
    share = min(1.0, rows / max(1, documents.count()))
    return documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) <= share * (1 << 20)).limit(2 * rows)


def per_document(
    documents: DataFrame,
    schema: str,
    work: Callable[[list[str]], dict[str, list]],
    carry: bool = False,
    forget: Callable[[], None] = lambda: None,
) -> DataFrame:
    """doc_id, held_out and the columns that ``work`` gives for a list of whole texts; a null text is passed as None.

    With ``carry``, each input row goes along as the struct ``row``. ``forget`` runs at the end
    of each task and drops what ``work`` remembers: Spark keeps the worker, and what it holds, for later tasks.
    """
    own = [held_out().alias("held_out"), F.col("doc_id").cast("long").alias("doc_id")]
    rows = documents.select(*own, F.struct(*documents.columns).alias("row") if carry else F.col("text").cast("string").alias("text"))
    passed = StructType([rows.schema[k] for k in ("doc_id", "held_out", *(["row"] if carry else []))])
    result = StructType([*passed, *StructType.fromDDL(schema)])
    kinds = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field("text").cast(pa.string()) if carry else batch.column("text")
            for i, j in pieces(text_buffer(texts)[1], BATCH_BYTES):
                found = work(texts.slice(i, j - i).to_pylist())
                columns = [pa.array(found[k.name], k.type) if k.name in found else batch.column(k.name).slice(i, j - i) for k in kinds]
                yield pa.RecordBatch.from_arrays(columns, names=kinds.names)
        batch = texts = found = columns = None
        forget()
        free_memory()

    return rows.mapInArrow(run, result)
