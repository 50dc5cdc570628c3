"""Prepare the table ``documents`` for training a language model, stage by stage.

Each stage takes all rows that the one before it kept and returns documents of
the same columns; the last one returns token ids. Between stages, the rows are
written as Parquet below ``spark.checkpoint.dir`` and read again, so a stage
that fails can be rerun from the one before it.

Further columns, whatever their names, pass through all stages but the last. Null and
empty texts go with the first stage. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.checkpoints import checkpoint_root
from smogline.llm.encoding import encode_documents
from smogline.llm.language import UNKNOWN, identify_languages
from smogline.llm.mixing import mix
from smogline.llm.near_dedup import group_near_duplicates
from smogline.llm.queries import VOCABULARY
from smogline.llm.secrets import redact_secrets

NEAR_WORDS, NEAR_SIMILARITY = 5, 80  # near copies share 80 % of their passages of five words


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language, and note the language found in the others."""
    rows = identify_languages(docs, carry=True).filter(F.col("lang_pred") != UNKNOWN)
    return rows.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies, one with an id if there is any.

    Different texts that share an id stay or go together; of equal ones, one stays.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)  # above usual ids, which come first
    key = F.coalesce(F.col("doc_id").cast("long"), made)
    groups = group_near_duplicates(docs.select(key.alias("doc_id"), "text"), NEAR_WORDS, NEAR_SIMILARITY)
    kept = groups.filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, key == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts, and bring their lengths up to date where the table has them."""
    rows = redact_secrets(docs)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop or repeat documents so that each source has its share; one taken in part counts from half on.

    Rows that share an id, or have none, are taken equally often.
    """
    times = mix(docs, F.array("source")).groupBy(F.col("doc_id").alias("id")).agg(F.round(F.max("times")).cast("int").alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(times.filter("times > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("secret removal", without_secrets),
    ("source mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
