"""The corpus operators applied to the tables of a folder, as digests of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.decontamination import benchmark_overlaps
from tallyho.llm.hard_negatives import hard_negatives
from tallyho.llm.language_id import identify_language, learn_languages
from tallyho.llm.language_model import score_texts
from tallyho.llm.merkle_manifest import folded_root, manifest, proof_digests, record_digest
from tallyho.llm.near_duplicates import near_duplicates
from tallyho.llm.packing import pack_documents
from tallyho.llm.quality_rules import score_quality
from tallyho.llm.repeated_passages import remove_repeated_passages
from tallyho.llm.sharding import shard_by_size
from tallyho.llm.toxicity import learn_toxicity, score_toxicity
from tallyho.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere, as sizes
    and a digest. ``text`` lacks shorter passages of over 50 words too."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"), passage_words=51)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        "text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    scored = score_quality(read_table(spark, source_dir, "documents"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the words they share."""
    return benchmark_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is kept out of the training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    models = learn_languages(documents.where(~held_out))
    return identify_language(documents, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "foreign")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size in bytes."""
    return shard_by_size(read_table(spark, source_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of token sequences, each piece's ids as a checksum."""
    return pack_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is kept out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = score_texts(read_table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the documents is kept out of the training."""
    documents, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = learn_toxicity(documents.where(~held_out), labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds once half of the documents have
    lost their line feeds."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    documents = read_table(spark, source_dir, "documents") \
        .withColumn("leaf_now", record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text))
    proven = manifest(documents, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", keep=["leaf_now"]) \
        .withColumn("folded_root", folded_root(F.col("leaf_now"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, in fixed-point numbers. Every seventh row has a
    wrong label, as in data labelled by machine."""
    rows = read_table(spark, source_dir, "embeddings") \
        .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = rows.select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 50 == 0, id_col="vec_id")
