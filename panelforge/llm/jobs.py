"""Jobs over the stored text tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.decontamination import find_leaks
from panelforge.llm.exact_dedup import exact_duplicates
from panelforge.llm.html_text import extract_main_text
from panelforge.llm.language import identify_languages, read_pieces, train_languages
from panelforge.llm.licenses import scan_licenses
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_dedup import near_duplicates
from panelforge.llm.quality import QualityModel, score_quality, train_quality
from panelforge.llm.ranked_search import rank_documents
from panelforge.llm.secrets import find_secrets
from panelforge.llm.sharding import shard_documents
from panelforge.sources.tables import read_table


def id_checksum(folds: int) -> F.Column:
    """The fold of a document: a checksum of its id, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it; ``contaminated`` if there are any."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("score").alias("score"))
    return docs.select("doc_id").join(by_doc, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), "score")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model fitted on the labelled documents outside the held-out third."""
    return train_quality(docs, labels.where(id_checksum(3) != 1))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with those marked that the model never learned from."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (id_checksum(3) == 1).alias("held_out"), "score", "predicted")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts found in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(id_checksum(5) != 0), read_pieces())
    return identify_languages(docs, model).select(
        "doc_id", (id_checksum(5) == 0).alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it of every document, in 16 shards of near-equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
