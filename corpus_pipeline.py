"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.decontamination import benchmark_overlaps
from tallyho.llm.near_duplicates import near_duplicates
from tallyho.llm.packing import pack_documents
from tallyho.llm.quality_rules import score_quality
from tallyho.llm.repeated_passages import remove_repeated_passages
from tallyho.llm.scratch import Scratch
from tallyho.sources.tables import read_table


PASSAGE_WORDS = 51
LEAK_WORDS = 8


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id is among ``ids`` (left_semi) or isn't (left_anti); null is an id."""
    return docs.alias("docs").join(ids.select("doc_id").alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")), how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules accept. Rows that share an id stay if one is accepted."""
    return _with_ids(docs, score_quality(docs).where("kept"), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; of rows with one id
    and text, one."""
    text_hash = max(docs.columns, key=len) + "_hash"  # no column has this name
    return _with_ids(docs, near_duplicates(docs).where("kept"), "left_semi") \
        .withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents without the passages of over 50 words that stand elsewhere; those with
    nothing left go."""
    shortest = 2 * PASSAGE_WORDS - 1  # words of one letter and the blanks between them
    cleaned = remove_repeated_passages(docs, length=shortest, least_words=PASSAGE_WORDS, whole_characters=True, carry=True) \
        .where("octet_length(kept) > 0")
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text)}
    return cleaned.select(*((new[c].cast(kind) if c in new else F.col("row")[c]).alias(c) for c, kind in docs.dtypes))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item. Fewer than ``LEAK_WORDS`` equal words are no leak,
    as any text may hold a short phrase."""
    overlaps = benchmark_overlaps(docs, read_table(spark, source_dir, "benchmark"))
    return _with_ids(docs, overlaps.where(F.col("n_equal") >= LEAK_WORDS), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result before the next."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, source_dir))
    return docs
