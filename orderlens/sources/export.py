"""Publishing results as headed CSV folders on any Hadoop filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How published files write NULL, so that empty text and one-column NULL rows survive.
NULL_TOKEN = r"\N"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    # quotes are doubled, so backslashes are plain text, and text may hold line breaks
    "escape": '"',
    "multiLine": "true",
    # timestamp_ntz values are written without a zone so they read back unchanged
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    # the writer trims values by default; published text must stay as computed
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, uri: str, single_file: bool = False) -> int:
    """Write ``df`` as a headed CSV folder at ``uri``, replacing earlier output.

    By default every task writes its own part file, so large results are
    written in parallel.  ``single_file=True`` funnels the rows through one
    task and keeps their order, for small sorted reports.  An empty result
    still yields a header-only file.  NULL is written as :data:`NULL_TOKEN`,
    which therefore cannot be told from the same two characters as text.  Returns the number of rows written,
    counted while writing rather than by a second pass.
    """
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.coalesce(1)
    counted.write.mode("overwrite").options(**_CSV_OPTIONS).csv(uri)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` with a known schema."""
    return (spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false")
            .schema(schema).csv(uri))
