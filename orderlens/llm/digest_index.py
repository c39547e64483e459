"""Exact duplicates of documents, found through an index of text digests that lasts between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import saved
from orderlens.session import run_id, scratch_folder

#: A text counts as very common if more than one in this many rows has it, so there are fewer such texts than this.
COMMON = 1000


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` (SHA-256 of the UTF-8 text, in hex) of every row; a NULL text is empty."""
    return docs.select(F.col("doc_id").cast("long"),
                       F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("digest"))


class DigestIndex:
    """The texts seen so far: one row per digest with the ``keep_id`` of the document that holds it.

    The index is a Parquet table in ``folder``, divided into ``buckets`` by
    digest and sorted within them.  A later session opens it by the same
    folder and number of buckets.  Lookups join new digests to it by sorted
    merge, so only the new digests are shuffled, never the index.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{run_id().replace('-', '_').lower()}"
        spark.sql(f"""CREATE TABLE {self.name} (digest STRING, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")

    @property
    def rows(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every text in the index."""
        return self.spark.table(self.name)

    def add(self, delivery: DataFrame) -> None:
        """Append the texts of ``delivery`` (rows of :func:`digests`) that the index lacks.

        Of equal texts in one delivery the largest ``doc_id`` is kept; a text
        that is indexed already keeps its document.  So adding a delivery
        again, whole or after a stop, changes nothing.
        """
        texts = delivery.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        new = texts.join(self.rows.hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)

    def close(self) -> None:
        """Forget the table's name in this session; its files stay in the folder."""
        self.spark.sql(f"DROP TABLE {self.name}")


def exact_duplicates(docs: DataFrame, folder: str | None = None, deliveries: int = 2) -> DataFrame:
    """The document that stays for every row of ``docs``, where equal texts stay once.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with that text),
    ``kept`` and ``text_sha256``.  Of equal texts the largest ``doc_id``
    stays.  To that end the newest ids go into the index at ``folder`` (by
    default a new one) first, and each of the ``deliveries`` after that adds
    only texts it has not seen.  With an index that holds earlier texts,
    their documents stay instead.

    A NULL text is empty.  A NULL ``doc_id`` stays only if no other row has
    its text.  Rows that repeat a ``doc_id`` and its text share one answer.
    Columns other than ``doc_id`` and ``text`` have no effect, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    rows = saved(digests(docs), "text-digests")
    index = DigestIndex(spark, folder or scratch_folder(spark, "digest-index"),
                        int(spark.conf.get("spark.sql.shuffle.partitions")))
    steps = [i / deliveries for i in range(deliveries - 1, 0, -1)]
    bounds = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)))).first()[0] if steps else []
    part = F.lit(0)
    for bound in bounds or []:
        part = part + F.coalesce(F.col("doc_id") < bound, F.lit(True)).cast("int")
    for number in range(deliveries):
        index.add(rows.where(part == number))

    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    texts = saved(sizes.join(index.rows, "digest"), "distinct-texts")
    index.close()
    total = texts.agg(F.sum("group_size")).first()[0] or 0
    common = F.broadcast(texts.where(F.col("group_size") * COMMON > total))
    others = rows.join(common, "digest", "left_anti").join(texts, "digest")
    return rows.join(common, "digest").union(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
