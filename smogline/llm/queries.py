"""Jobs that prepare a corpus for language-model training, over the table ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.anchor_dedup import remove_repeated_passages
from smogline.llm.divergence import compare_sources
from smogline.llm.encoding import encode_documents
from smogline.llm.language import identify_languages
from smogline.llm.line_rules import clean_lines
from smogline.llm.merkle import compare_with_edits
from smogline.llm.mixing import mix
from smogline.llm.near_dedup import group_near_duplicates
from smogline.llm.search import search
from smogline.llm.secrets import find_secrets
from smogline.llm.suffix_dedup import remove_repeated_strings
from smogline.llm.toxicity import learn_toxicity, score_toxicity

VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def suffix_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without byte strings found elsewhere in the corpus."""
    return remove_repeated_strings(documents(spark, tables)).drop("kept")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without word passages that an earlier one holds."""
    return remove_repeated_passages(documents(spark, tables)).drop("kept_text")


def fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited copy, and how alike they are."""
    return compare_with_edits(documents(spark, tables)).drop("changed_sections")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Line and text counts of each document, and whether the cleaned text is worth keeping."""
    return clean_lines(documents(spark, tables)).drop("clean_text")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    rows = mix(documents(spark, tables), F.array("source"))
    return rows.select("doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"), F.get("targets", F.lit(0)).alias("target"), "taken")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document: counts by pattern, and where they are."""
    return find_secrets(documents(spark, tables)).drop("found")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of each document, and which one of it to keep."""
    return group_near_duplicates(documents(spark, tables))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the table ``labels``."""
    texts = documents(spark, tables)
    return score_toxicity(texts, learn_toxicity(texts, spark.read.parquet(f"{tables}/labels.parquet")))


def encode(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    return encode_documents(documents(spark, tables), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=False)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(documents(spark, tables)).drop("spans")


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words most typical of each."""
    return compare_sources(documents(spark, tables))


def ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each item of the table ``benchmark`` best."""
    return search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
