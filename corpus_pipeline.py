"""The corpus pipeline: from collected documents to a training mix, stage by stage.

Every stage works on all documents that the stage before it kept.  Its result is written as Parquet
under the shared checkpoint folder and read again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.decontamination import drop_contaminated
from panelforge.llm.exact_dedup import drop_exact_duplicates
from panelforge.llm.jobs import quality_model
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_dedup import drop_near_duplicates
from panelforge.llm.quality import keep_good
from panelforge.llm.storage import stored
from panelforge.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality model rejects."""
    return keep_good(docs, quality_model(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, with ``copies``, how often each is to be used.

    A document without words adds nothing to a mix and is left out.  A column ``copies`` that the documents
    already have is replaced.
    """
    docs = docs.drop("copies")
    taken = mix_sources(docs).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.join(taken, "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
