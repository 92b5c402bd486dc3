"""Find documents with equal texts by splitting them on successive bytes.

Texts are dealt by their first bytes, each part by the next bytes, and so on, until a part
holds one text or texts that have ended: those are equal, and no digest is needed to tell.
Only parts too large for one task are split across the cluster, by counts that are summed up
before they are shuffled. A large part whose texts have all ended is settled by its count, so
thousands of copies never meet in one task. Everything else is then shuffled once, and each
task splits its small parts to the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 64 << 20
"""A part of at most this size is split within one task."""
PARTS = 500
"""Parts of small tables are split in tasks from 1/500 of all bytes on."""
MOST_PARTS = 50_000
"""Large parts at any depth; in tables beyond 3 TB a task takes more bytes instead."""
DIGITS_BYTES = 32 << 20
"""Bytes of all large parts' digits, which every executor gets."""
FIRST_DIGIT = 16


def _digit(start: int, width: int) -> Column:
    return F.substr("bytes", F.lit(start + 1), F.lit(width))


def equal_texts(texts: list[bytes]) -> Iterator[list[int]]:
    """The positions of equal texts, split by ever longer pieces; single texts too."""
    start, width, parts = 0, FIRST_DIGIT, [list(range(len(texts)))]
    while parts:
        undecided = []
        for part in parts:
            split = defaultdict(list)
            for i in part:
                split[texts[i][start : start + width]].append(i)
            for digit, members in split.items():
                if len(members) == 1 or len(digit) < width:
                    yield members
                else:
                    undecided.append(members)
        start, width, parts = start + width, width * 4, undecided


def _settle(part: pa.Table) -> pa.Table:
    """The rows of one small part with their groups."""
    ids = part.column("doc_id").to_pylist()
    keep, size = [None] * len(ids), [0] * len(ids)
    for members in equal_texts(part.column("bytes").to_pylist()):
        last = max((ids[i] for i in members if ids[i] is not None), default=None)
        for i in members:
            keep[i], size[i] = last, len(members)
    return pa.table(
        {
            "doc_id": part.column("doc_id"),
            "keep_id": pa.array(keep, part.schema.field("doc_id").type),
            "group_size": pa.array(size, pa.int64()),
            "text_sha256": part.column("text_sha256"),
        }
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The largest ``doc_id`` of a group is its ``keep_id``, and ``kept`` marks its row. Texts are
    equal when all their bytes are; a null text counts as empty. Every row counts, repeated
    ones too: rows that repeat both text and id are kept or dropped together. Null ids are kept
    only where a group has no other. Columns other than ``doc_id`` and ``text`` are ignored,
    and without rows the result is empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    size = F.octet_length("bytes") + F.lit(8).cast("long")
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    limit = max(total // MOST_PARTS, min(TASK_BYTES, total // PARTS), 1)
    widest = max(FIRST_DIGIT, DIGITS_BYTES // max(1, total // limit))

    # ``depth`` counts the splits that a row's part has been through, ``part`` tells those apart.
    placed = rows.withColumns({"depth": F.lit(0), "part": F.lit(0).cast("long"), "ended": F.lit(False)})
    placed = placed.withColumns({"keep_id": F.lit(None).cast(docs.schema["doc_id"].dataType), "group_size": F.lit(None).cast("long")})
    start, width, depth, digits = 0, FIRST_DIGIT, 0, F.lit(None).cast("binary")
    while True:
        digit = F.when((F.col("depth") == depth) & ~F.col("ended"), _digit(start, width))
        digits = F.coalesce(digits, digit)
        large = (
            placed.select("doc_id", "bytes", F.col("part").alias("parent"), digit.alias("digit"))
            .where("digit IS NOT NULL")
            .groupBy("parent", "digit")
            .agg(F.max("doc_id").alias("last"), F.count("*").alias("rows"), F.sum(size).alias("size"))
            .where((F.col("size") > limit) & (F.col("rows") > 1))
            .select("parent", "digit", "last", "rows", F.monotonically_increasing_id().alias("child"))
            .checkpoint()
        )
        if large.isEmpty():
            break
        # At most total / limit rows with digits of DIGITS_BYTES together.
        placed = placed.withColumn("digit", digit).join(
            F.broadcast(large.withColumnRenamed("digit", "its")), (F.col("part") == F.col("parent")) & (F.col("digit") == F.col("its")), "left"
        )
        ended = F.col("child").isNotNull() & (F.octet_length("digit") < width)
        placed = placed.select(
            "doc_id",
            "bytes",
            F.when(F.col("child").isNotNull(), F.lit(depth + 1)).otherwise(F.col("depth")).alias("depth"),
            F.coalesce("child", "part").alias("part"),
            (F.col("ended") | ended).alias("ended"),
            F.when(ended, F.col("last")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.when(ended, F.col("rows")).otherwise(F.col("group_size")).alias("group_size"),
        )
        start, width, depth = start + width, min(width * 4, widest), depth + 1

    placed = placed.withColumn("text_sha256", F.sha2("bytes", 256))
    kind = docs.schema["doc_id"].dataType.simpleString()
    task = F.pmod(F.xxhash64("depth", "part", digits), F.lit(-(-total // limit)))
    small = (
        placed.where("NOT ended")
        .select("doc_id", "bytes", "text_sha256", task.alias("task"))
        .groupBy("task")
        .applyInArrow(lambda part: _settle(part), f"doc_id {kind}, keep_id {kind}, group_size long, text_sha256 string")
    )
    groups = small.unionByName(placed.where("ended").select(small.columns))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
