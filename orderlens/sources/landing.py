"""Landing raw tables as typed Parquet under one storage root.

Each landing is a new folder of whole tables.  A small marker file, written
last, makes it the one that readers take, so they see all tables of a landing
or none, also on object stores, which cannot move a folder in one step.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import file_system
from orderlens.sources.keyed_table import next_snapshot, snapshots
from orderlens.sources.tables import table_path

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])
MARKER = "_LANDED"


def land_table(df: DataFrame, uri: str) -> int:
    """Write one typed table as Parquet to the new folder ``uri``; returns its rows, counted while writing."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(uri)
    return int(obs.get["rows"])


def latest_landing(spark: SparkSession, root_uri: str) -> str:
    """The folder of the latest complete landing under ``root_uri``, a root for :func:`load_tables`."""
    root = root_uri.rstrip("/")
    complete = snapshots(spark, root, f"/{MARKER}")
    if not complete:
        raise FileNotFoundError(f"no complete landing under {root_uri}")
    return f"{root}/{complete[-1]}"


def land_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root_uri: str,
                concurrent: int = 4) -> DataFrame:
    """Land every table in a new folder under ``root_uri``; returns ``(table_name, row_count)``.

    A run that stops or fails leaves the earlier landing the latest one.
    Nothing is moved or deleted; earlier landings can be removed once nobody
    reads them.
    """
    target = next_snapshot(spark, root_uri.rstrip("/"))
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        counts = list(pool.map(lambda name: (name, land_table(tables[name], table_path(target, name))), tables))
    fs, marker = file_system(spark, f"{target}/{MARKER}")
    fs.create(marker, False).close()
    return spark.createDataFrame(counts, COUNT_SCHEMA)
