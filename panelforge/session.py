"""Session helpers: where durable intermediate output goes.

Jobs that write files (extracts, parsed loads, stream state, fitted models) write them under
the shared folder named by ``spark.checkpoint.dir``.  That folder must be reachable from
every executor, so a lost executor never loses written state.  Where it is not set, they write
under the warehouse folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also registered with the SparkContext."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/panelforge/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before iterative work (model fitting, repeated scans) so that a lost executor
    recomputes from the checkpoint instead of from the raw scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` that tells column names apart by case, for results to write."""
    own = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        value = spark.conf.get(key, None)
        if value is not None:
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own
