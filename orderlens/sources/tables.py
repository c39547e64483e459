"""Reading the raw marketplace tables.

Tables live under one storage root (``file://``, ``hdfs://``, ``s3a://`` or
any other Hadoop URI), one Parquet file or folder per table named
``<table>.parquet``, or one headed CSV per table named ``<table>.csv``.
Columns are bound by name and cast to the declared schema in
:mod:`orderlens.sources.schema`; extra columns pass through in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schema import TABLE_NAMES, TABLES

# Tables whose free-text columns may hold quoted line breaks; their CSVs
# are read in multi-line mode (which makes a file unsplittable).
MULTILINE_CSV = frozenset({"order_reviews"})


class MissingColumnError(ValueError):
    """A declared column is absent from a table."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table!r} lacks required column {column!r}")
        self.table = table
        self.column = column


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` under ``root`` for the given file format."""
    return f"{root.rstrip('/')}/{table}.{fmt}"


def bind(df: DataFrame, table: str) -> DataFrame:
    """Bind ``df`` to the declared columns of ``table`` by name.

    Declared columns are cast to their declared types in place; a value
    that does not parse or fit fails the query that reads it, naming table,
    column and value.  Columns the schema does not name keep their position and value.  A missing
    declared column raises :class:`MissingColumnError`.
    """
    declared = dict(TABLES[table])
    present = set(df.columns)
    for col in declared:
        if col not in present:
            raise MissingColumnError(table, col)
    out: list[Column] = []
    for name, dtype in df.dtypes:
        if name in declared and dtype != declared[name].simpleString():
            value = F.col(name).try_cast(declared[name])
            problem = F.concat(F.lit(f"{table}.{name}: no {declared[name].simpleString()}: "),
                               F.col(name).cast("string"))
            out.append(F.when(value.isNull() & F.col(name).isNotNull(), F.raise_error(problem))
                       .otherwise(value).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def flag_unfit(text: DataFrame, table: str) -> DataFrame:
    """``text``, unparsed rows of ``table``, with the values that their declared types cannot hold.

    Adds ``unfit``, an array of ``(column_name, bad_value)``, empty where the
    row can be bound.  A missing declared column raises :class:`MissingColumnError`.
    """
    found = []
    for name, dtype in TABLES[table]:
        if name not in text.columns:
            raise MissingColumnError(table, name)
        value = F.col(name)
        found.append(F.when(value.isNotNull() & value.try_cast(dtype).isNull(),
                            F.struct(F.lit(name).alias("column_name"), value.alias("bad_value"))))
    return text.withColumn("unfit", F.array_compact(F.array(*found)))


def scan_csv(spark: SparkSession, path: str, infer_schema: bool = True,
             multiline: bool = False, null_value: str = "") -> DataFrame:
    """Read a headed CSV, inferring column types unless told not to.

    ``null_value`` is the text that stands for NULL.
    Inference costs an extra pass over the data; loads of known tables use
    :func:`read_table`, which reads text and casts by name instead.
    """
    reader = (spark.read.option("header", True).option("inferSchema", infer_schema)
              .option("mode", "PERMISSIVE").option("nullValue", null_value))
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``root`` and bind it to its declared schema."""
    path = table_path(root, table, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = scan_csv(spark, path, infer_schema=False, multiline=table in MULTILINE_CSV)
        # strip a byte-order mark or stray blanks from header names
        raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    else:
        raw = spark.read.format(fmt).load(path)
    return bind(raw, table)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Load the marketplace tables under ``root``, each bound to its declared schema.

    The result maps table name to a lazy DataFrame; nothing is read until a
    query runs, and each query prunes the columns it needs.
    """
    names = tuple(tables) if tables is not None else TABLE_NAMES
    return {name: read_table(spark, root, name, fmt) for name in names}


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose DataFrames to ``spark.sql`` as temporary views named ``prefix + key``."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
