"""Format conversations for training, with a mark on what the model is to learn.

A template (see ``templates``) writes each turn. Turns follow in the order of their
numbers, ties by role and text. A conversation is written in parts of at most
``PART_TURNS`` turn numbers, so a very long one is spread over many tasks; the usual
conversation is one part. A part that grows beyond ``PART_CHARS`` is written in several
rows. Each row has its text and the spans of it that the model is to learn.

A missing text or role counts as an empty one, a missing turn number comes first.
Repeated rows are turns of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.templates import Template, Written

INSTRUCTIONS = (
    '{% if role == "user" %}[INST] {{ text }} [/INST]'
    '{% elif role == "assistant" %}{% generation %}{{ text }}{% endgeneration %}</s>'
    "{% else %}[ROLE] {{ role }} [/ROLE] {{ text }}</s>{% endif %}"
)
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\] (?P<role>.*?) \[/ROLE\] (?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.S)
PART_TURNS = 1_000
PART_CHARS = 4_000_000
BATCH_ROWS = 500
PARTS = "conv_id long, part long, piece int, n_turns long, text string, generated array<struct<start long, end long>>"


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of some hundred rows or some megabytes of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) >= BATCH_ROWS or size >= PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = INSTRUCTIONS, **constants: object) -> DataFrame:
    """conv_id, part, piece, n_turns, text and generated (spans of the text, end exclusive), in code points."""
    Template(template, **constants)  # tell of mistakes here, not on the executors
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)))
    rows = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    kinds = [("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int32()), ("n_turns", pa.int64()), ("text", pa.string())]
    schema = pa.schema([*kinds, ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, **constants)

        def written() -> Iterator[dict]:
            for (conv_id, part), members in groupby(rows_of(batches), lambda r: (r["conv_id"], r["part"])):
                out, piece, n = Written(), 0, 0

                def row() -> dict:
                    spans = [{"start": a, "end": b} for a, b in out.generated]
                    return {"conv_id": conv_id, "part": part, "piece": piece, "n_turns": n, "text": "".join(out.parts), "generated": spans}

                for member in members:
                    if out.size >= PART_CHARS:
                        yield row()
                        out, piece, n = Written(), piece + 1, 0
                    compiled.write(member, out)
                    n += 1
                yield row()

        return batches_of(written(), schema)

    return rows.mapInArrow(run, PARTS)


def read_turns(text: str, template: Template) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a text that ``INSTRUCTIONS`` wrote."""
    for turn in TURN.finditer(text):
        role, said = turn["role"], turn[turn.lastgroup]
        yield (turn.lastgroup if role is None else template.restore(role)), template.restore(said)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: a row per conversation with digests of its turns and of what the model is to learn.

    A digest runs over a conversation from its start to its end, so one task reads
    all its parts in order, one at a time.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kinds = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(INSTRUCTIONS)

        def read() -> Iterator[dict]:
            for conv_id, parts in groupby(rows_of(batches), lambda r: r["conv_id"]):
                turns, loss, n, learned, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for part in parts:
                    size += len(part["text"])
                    for role, said in read_turns(part["text"], template):
                        turns.update(f"{role}\n{said}\n".encode())
                        n += 1
                    for span in part["generated"]:
                        said = template.restore(part["text"][span["start"] : span["end"]])
                        loss.update(said.encode())
                        learned += len(said)
                yield dict(zip(arrow.names, (conv_id, n, turns.hexdigest(), learned, loss.hexdigest(), size), strict=True))

        return batches_of(read(), arrow)

    rows = formatted.select("conv_id", "part", "piece", "text", "generated")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(run, schema)
