"""A hash tree over documents: one root digest for a dataset, and a proof for every document.

Documents form one tree per group (such as their source), ordered by id, and
the groups' roots form a tree above them.  Sixteen neighbours make a node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import saved

FAN_OUT = 16
_FAN_BITS = 4
#: Each 64-bit word of a bitmap covers 64 ids, and each step of the directory this power of two of entries.
_STEP_BITS = 10
_TOP = 512


def digest(*parts: Column) -> Column:
    """SHA-256, in hex, of the parts one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of some values: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    def one(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(one, columns))


def _ranks(words: DataFrame) -> DataFrame:
    """``before`` and ``total``: how many ids of the tree come before each word's, and how many it has.

    ``words`` holds ``tree``, ``node`` (the ids' shared upper bits) and
    ``ones``.  A directory sums the counts of up to 1024 neighbours at a
    time, so no task ever holds all words of a tree.
    """
    levels = [words.select("tree", "node", "ones")]
    while True:
        up = levels[-1].groupBy("tree", F.shiftright("node", _STEP_BITS).alias("node")).agg(F.sum("ones").alias("ones"))
        levels.append(saved(up, "id-directory"))
        if levels[-1].where(~F.col("node").between(-_TOP, _TOP - 1)).isEmpty():
            break

    def running(*parent: str) -> Column:
        earlier = Window.partitionBy("tree", *parent).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("ones").over(earlier), F.lit(0))

    found = levels[-1].select("tree", "node", running().alias("before"),
                              F.sum("ones").over(Window.partitionBy("tree")).alias("total"))
    for nodes in reversed(levels[:-1]):
        inner = nodes.withColumn("parent", F.shiftright("node", _STEP_BITS)).withColumn("inner", running("parent"))
        found = inner.join(found.withColumnRenamed("node", "parent"), ["tree", "parent"]).select(
            "tree", "node", (F.col("before") + F.col("inner")).alias("before"), "total")
    return found


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``doc_id``, ``leaf`` and more) with their ``place`` in the tree and its ``total``.

    Ids are set in bitmaps of 64, merged by group; a leaf's place is the
    number of set bits before its own, so leaves are never sorted.  A NULL id
    comes first.  Rows of a tree that repeat an id share its place.
    """
    at = F.coalesce("doc_id", F.lit(-2 ** 63))
    rows = leaves.withColumn("node", F.shiftright(at, 6)).withColumn("bit", at.bitwiseAND(F.lit(63)).cast("int"))
    words = saved(rows.groupBy("tree", "node").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
                  .withColumn("ones", F.bit_count("bits").cast("long")), "id-bitmaps")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    return (rows.join(words.join(_ranks(words), ["tree", "node"]), ["tree", "node"])
            .withColumn("place", F.col("before") + lower).drop("node", "bit", "bits", "ones", "before"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Levels above ``nodes`` (``tree``, ``place``, ``total``, ``digest``), up to one node per tree.

    Each row holds the ``run`` of up to 16 digests below it, in order.  A
    tree of one node is passed on unchanged.
    """
    levels = []
    while True:
        slot = F.struct(F.col("place").bitwiseAND(F.lit(FAN_OUT - 1)).alias("slot"), "digest")
        runs = nodes.groupBy("tree", F.shiftright("place", _FAN_BITS).alias("place")).agg(
            F.max("total").alias("below"), F.array_sort(F.collect_list(slot)).getField("digest").alias("run"))
        levels.append(saved(runs.withColumn("digest", F.when(F.col("below") == 1, F.col("run")[0]).otherwise(
            F.sha2(F.array_join("run", ""), 256))), "tree-level"))
        nodes = levels[-1].select("tree", "place", "digest", F.shiftright(
            F.col("below") + (FAN_OUT - 1), _FAN_BITS).alias("total"))
        if nodes.where("total > 1").isEmpty():
            return levels


def _extended(slot: Column) -> Column:
    """The ``path`` above a node, with the siblings to the left and right of ``slot`` put first."""
    run = F.col("run")
    beside = F.struct(F.array_join(F.slice(run, F.lit(1), slot), "").alias("left"),
                      F.array_join(F.slice(run, slot + 2, F.lit(FAN_OUT)), "").alias("right"))
    return F.when(F.col("below") == 1, F.col("path")).otherwise(F.concat(F.array(beside), "path"))


def _paths(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """``path`` of every node of the lowest of ``levels``, from that of each tree's root in ``top``."""
    found = top.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        below = level.join(found, ["tree", "place"]).select("*", F.posexplode("run").alias("slot", "_"))
        found = below.select("tree", (F.col("place") * FAN_OUT + F.col("slot")).alias("place"),
                             _extended(F.col("slot")).alias("path"), *[c for c in top.columns if c not in ("tree", "path")])
    return found


def _numbered(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of ``by``, counted partition by partition."""
    spread = saved(rows.repartitionByRange(by).sortWithinPartitions(by).withColumn(
        "_at", F.monotonically_increasing_id()), "ordered-groups").withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spread.groupBy("_part").agg(F.count("*").alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return spread.join(F.broadcast(parts), "_part").withColumn(
        "place", F.col("_before") + F.col("_at").bitwiseAND(F.lit(2 ** 33 - 1))).drop("_at", "_part", "_rows", "_before")


def prove(leaves: DataFrame, group: str = "source") -> DataFrame:
    """Hash tree over ``leaves``: every row with its group's ``subroot``, the ``root`` and its ``path``.

    ``leaves`` has ``doc_id``, ``leaf`` (see :func:`leaf_digest`), the
    ``group`` column and any others, which pass through.  ``path`` lists,
    from the leaf up, the digests to the left and right of each node on the
    way to the root: what :func:`folded` needs to compute the root again.

    Leaves of a group ascend by ``doc_id``, NULL first; groups ascend by
    name, NULL first.  If rows of a group repeat an id, the smallest of their
    leaves enters the tree, and a row with another leaf does not fold to the
    root.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = saved(placed(leaves.withColumn("tree", tree)), "placed-leaves")
    nodes = rows.groupBy("tree", "place").agg(F.min("leaf").alias("digest"), F.max("total").alias("total"))
    lower = _levels(nodes)
    subroots = _numbered(lower[-1].select(F.col("tree").alias("group"), F.col("digest").alias("subroot")), "group")
    groups = subroots.count()
    upper = _levels(subroots.select(F.lit("").alias("tree"), "place", F.lit(groups).cast("long").alias("total"),
                                    F.col("subroot").alias("digest")))
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    top = upper[-1].select("tree", nothing.alias("path"), F.col("digest").alias("root"))
    slot = F.col("place").bitwiseAND(F.lit(FAN_OUT - 1)).cast("int")
    above = _paths(upper, top).withColumnRenamed("place", "parent").join(
        upper[0].select("tree", F.col("place").alias("parent"), "run", "below"), ["tree", "parent"])
    above = (subroots.withColumn("parent", F.shiftright("place", _FAN_BITS)).join(above, "parent")
             .select(F.col("group").alias("tree"), _extended(slot).alias("path"), "subroot", "root"))
    parents = _paths(lower, above).join(lower[0].select("tree", "place", "run", "below"), ["tree", "place"])
    return (rows.withColumn("parent", F.shiftright("place", _FAN_BITS)).withColumn("slot", slot).drop("place")
            .join(parents.withColumnRenamed("place", "parent"), ["tree", "parent"])
            .select(*leaves.columns, "subroot", "root", _extended(F.col("slot")).alias("path")))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings in ``path``, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def verify_texts(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts in column ``received`` against the hash tree of ``docs``.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.
    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of the siblings on the way to the root), ``folded_root`` (the root
    that the received text leads to) and ``verified``, whether it is the root.
    NULLs and repeated ids are treated as in :func:`prove`.
    """
    def leaf(text: str) -> Column:
        return leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                         leaf("text").alias("leaf"), leaf(received).alias("received_leaf"))
    return prove(leaves).select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
