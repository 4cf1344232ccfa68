"""Intermediate tables of the text jobs, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelforge.session import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
