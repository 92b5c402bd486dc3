"""A Merkle tree over a table of documents, to show which rows have changed since.

Every row is a leaf, hashed with all its columns. Within a language, eight neighbours in
``doc_id`` order share a parent, and so on up to one hash for the language; the languages'
hashes are joined to one root in the same way. The levels are stored as rows that name their
parent. A recursive query then climbs from every leaf to the root: it gathers the hashes
beside the path, which are the leaf's proof, and folds the row's present content with them.
The result equals the root only if the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenhouse.workspace import fresh_location

FAN = 8
"""Nodes that share a parent."""
DIGEST = 64
"""Characters of a hash in hexadecimal."""
TOP = "*"
"""The tree above the languages; theirs are ``-`` for null and ``=<lang>``, which sort null first."""


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null and ``<UTF-8 bytes>:<value>`` otherwise."""
    values = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, a leaf's number in its tree, the tree's ``size`` and its ``rank`` among the trees.

    Rows are sorted across tasks and stored; a task's share of a tree starts after the shares
    before it.
    """
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "doc_id", "leaf", "present"]
    rows = leaves.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    rows = rows.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")).checkpoint()
    shares = rows.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "tree",
        "task",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
        (F.dense_rank().over(Window.orderBy("tree")) - 1).cast("long").alias("rank"),  # a row for each tree and task
    )
    return rows.join(shares, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


_NODE_COLUMNS = ["tree", "place", "size", "rank", "digests", "hash"]


def _link(level: int, trees: int) -> list[Column]:
    """Where a node of ``level`` has its parent, and which child it is there; null for the root.

    ``size`` is the number of nodes on the node's own level. A tree's last node belongs to the
    tree above the languages, unless that is its own or there is one language only.
    """
    inner, last = F.col("size") > 1, (F.col("tree") != TOP) & F.lit(trees > 1)

    def pick(within: Column, above: Column) -> Column:
        return F.when(inner, within).when(last, above)

    return [
        pick(F.col("tree"), F.lit(TOP)).alias("up_tree"),
        pick(F.lit(level + 1), F.lit(1)).alias("up_level"),
        pick(F.expr(f"place div {FAN}"), F.expr(f"rank div {FAN}")).alias("up_place"),
        pick(F.col("place") % FAN, F.col("rank") % FAN).cast("int").alias("child"),
    ]


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: one row for every ``FAN`` neighbours, with their ``digests`` end to end."""
    family = F.array_sort(F.collect_list(F.struct("place", "hash")))
    parents = nodes.where("size > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("place"))
    return parents.agg(
        F.first("size").alias("size"), F.first("rank").alias("rank"), F.array_join(family["hash"], "").alias("digests")
    ).withColumns({"size": F.ceil(F.col("size") / FAN), "hash": F.sha2("digests", 256)})


def _store_levels(nodes: DataFrame, level: int, most: int, trees: int, path: str) -> None:
    """Write ``nodes`` and all levels above them; the largest tree has ``most`` nodes on this one."""
    spark = nodes.sparkSession
    while True:
        part = f"{path}/level={level}"
        nodes.select(*_NODE_COLUMNS, *_link(level, trees)).write.mode("append").parquet(part)
        if most <= 1:
            return
        nodes, level, most = _parents(spark.read.parquet(part)), level + 1, -(-most // FAN)


CLIMB_SQL = f"""
WITH RECURSIVE climb (leaves, proof, hash, subroot, up_tree, up_level, up_place, child) AS (
  SELECT leaves, '', hash, subroot, up_tree, up_level, up_place, child FROM {{starts}}
  UNION ALL
  SELECT transform(c.leaves, leaf -> named_struct(
           'doc_id', leaf.doc_id, 'leaf', leaf.leaf,
           'folded', sha2(concat(left(p.digests, {DIGEST} * c.child), leaf.folded,
                                 substring(p.digests, {DIGEST} * c.child + {DIGEST + 1})), 256))),
         concat(c.proof, left(p.digests, {DIGEST} * c.child), substring(p.digests, {DIGEST} * c.child + {DIGEST + 1})),
         p.hash,
         coalesce(c.subroot, CASE WHEN p.up_tree IS DISTINCT FROM p.tree THEN p.hash END),
         p.up_tree, p.up_level, p.up_place, p.child
  FROM climb c JOIN {{nodes}} p ON p.tree = c.up_tree AND p.level = c.up_level AND p.place = c.up_place
)
SELECT leaves, proof, hash AS root, subroot FROM climb WHERE up_tree IS NULL LIMIT ALL
"""
"""From the leaves of each lowest parent up to the root, gathering the hashes beside the path."""


def prove_documents(docs: DataFrame, present_text: Column | None = None) -> DataFrame:
    """Each row's hashes in the tree over ``docs``, and whether its present text still fits them.

    ``present_text`` is what the row's text is now, by default unchanged. The result has
    ``doc_id``, ``leaf``, its language's hash ``subroot``, ``root``, ``proof_sha256`` (of the
    hashes beside the path, upwards and from left to right), ``folded_root`` from the present
    text, and ``verified``.

    Every row is a leaf, repeated ones and those with null ids too (null ids come first, and
    rows of one id are ordered by their hash). Columns other than ``doc_id``, ``source``,
    ``lang``, ``n_chars`` and ``text`` are ignored. Without rows the result is empty; a single
    row is itself the root. The leaves below one parent climb together, as they share the
    path above it.
    """
    spark = docs.sparkSession
    path = fresh_location(spark, "manifest")
    present = F.col("text") if present_text is None else present_text
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = _numbered(
        docs.select(
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
            "doc_id",
            leaf_hash(*known, F.col("text")).alias("leaf"),
            leaf_hash(*known, present).alias("present"),
        )
    )

    # The lowest parents with their leaves. A language's only leaf has none and stands for itself.
    family = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "present")))
    lowest = leaves.groupBy("tree", F.expr(f"place div {FAN}").alias("place")).agg(
        F.first("size").alias("leaves"), F.first("rank").alias("rank"), family.alias("family")
    )
    digests = F.array_join("family.leaf", "")
    lowest = lowest.withColumns(
        {
            "size": F.ceil(F.col("leaves") / FAN),
            "digests": digests,
            "hash": F.when(F.col("leaves") > 1, F.sha2(digests, 256)).otherwise(digests),
        }
    )
    lowest.write.parquet(f"{path}/leaves")
    lowest = spark.read.parquet(f"{path}/leaves")
    most, trees = lowest.agg(F.coalesce(F.max("size"), F.lit(1)), F.coalesce(F.max("rank") + 1, F.lit(1))).first()

    nodes = f"{path}/nodes"
    _store_levels(lowest, 1, most, trees, nodes)
    if trees > 1:
        # The languages' hashes are the lowest nodes of one more tree.
        tops = spark.read.parquet(nodes).where("size = 1")
        tops = tops.withColumns({"tree": F.lit(TOP), "place": F.col("rank"), "size": F.lit(trees).cast("long")})
        _store_levels(tops, 0, trees, trees, f"{path}/top")
        stored = spark.read.parquet(nodes).unionByName(spark.read.parquet(f"{path}/top"))
    else:
        stored = spark.read.parquet(nodes)

    own = F.expr(
        f"""transform(family, (leaf, i) -> named_struct('doc_id', leaf.doc_id, 'leaf', leaf.leaf, 'folded',
            if(leaves = 1, leaf.present, sha2(concat(left(digests, {DIGEST} * i), leaf.present,
                                                     substring(digests, {DIGEST} * i + {DIGEST + 1})), 256))))"""
    )
    starts = lowest.select(own.alias("leaves"), "hash", F.when(F.col("size") == 1, F.col("hash")).alias("subroot"), *_link(1, trees))
    climbed = spark.sql(CLIMB_SQL, args=None, starts=starts, nodes=stored)
    siblings = f"concat(left(digests, {DIGEST} * i), substring(digests, {DIGEST} * i + {DIGEST + 1}))"
    return (
        climbed.withColumn("digests", F.array_join("leaves.leaf", ""))
        .select(
            F.explode(F.expr(f"transform(leaves, (leaf, i) -> struct(leaf, sha2(concat({siblings}, proof), 256) AS proof_sha256))")).alias("l"),
            "subroot",
            "root",
        )
        .select(
            "l.leaf.doc_id", "l.leaf.leaf", "subroot", "root", "l.proof_sha256",
            F.col("l.leaf.folded").alias("folded_root"), (F.col("l.leaf.folded") == F.col("root")).alias("verified"),
        )
    )
