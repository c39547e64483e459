"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import scratch_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    It cuts lineage: whatever executors are lost later, the rows are read
    again instead of being computed again.  The files lie in a new folder per
    call beneath the session's checkpoint folder and expire with its contents.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
