"""Deal documents to shards of nearly equal size by a histogram sort.

Every row has a sort key, and each shard takes one range of keys. To place the borders,
the exact bytes below many candidate keys are counted at once, and the candidates close in
on each border until it is near enough to its target. Then all rows move once.

Rows of equal texts have neighbouring keys and so share a shard, unless a border must run
through them to keep the sizes equal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 62
PROBES = 4096
"""Candidate keys counted in one pass, over all borders together."""
GROUP_ROWS = 4096
"""Rows that one task numbers together, on average."""


@dataclass
class _Border:
    """One border lies between the keys ``low`` and ``high``; ``below`` counts bytes under ``low``."""

    target: float
    low: int
    high: int
    below: int
    inside: int
    rows: int
    found: int | None = None

    def narrow(self, cells: list[tuple[int, int, int, int]], tolerance: float) -> None:
        """Go to the cell (start, end, bytes, rows) that holds the target; settle when it is near."""
        below = self.below
        for start, end, size, rows in cells:
            if below + size >= self.target:
                self.low, self.high, self.below, self.inside, self.rows = start, end, below, size, rows
                break
            below += size
        before, after = self.target - self.below, self.below + self.inside - self.target
        if min(before, after) <= tolerance or self.rows <= 1 or self.high - self.low <= 1:
            self.found = self.low if before <= after else self.high


def borders(sized: DataFrame, parts: int, tolerance: float = 0.001) -> list[int]:
    """The ``parts - 1`` keys that cut the bytes of ``sized`` (``key``, ``size``) into equal parts.

    A part is off by at most ``tolerance`` of its size at each border, or by half of the one
    row (or rows of one key) that lies there.
    """
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    found = [_Border(total * i / parts, 0, 1 << KEY_BITS, 0, total, rows) for i in range(1, parts)]
    while open_borders := [b for b in found if b.found is None]:
        ranges = sorted({(b.low, b.high) for b in open_borders})
        probes = max(2, PROBES // len(ranges))
        steps = [max(1, math.ceil((high - low) / probes)) for low, high in ranges]
        cell = F.lit(None)
        for i, ((low, high), step) in enumerate(zip(ranges, steps, strict=True)):
            within = F.col("key").between(low, high - 1)
            cell = F.when(within, F.expr(f"{i * (probes + 1)} + (key - {low}L) div {step}L")).otherwise(cell)
        counts = (
            sized.select(cell.alias("cell"), "size")
            .where("cell is not null")
            .groupBy("cell")
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .collect()  # at most PROBES rows and one for each border
        )
        cells: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {r: [] for r in ranges}
        for row in sorted(counts, key=lambda r: r["cell"]):
            i, k = divmod(row["cell"], probes + 1)
            start = ranges[i][0] + k * steps[i]
            cells[ranges[i]].append((start, min(start + steps[i], ranges[i][1]), row["size"], row["rows"]))
        for border in open_borders:
            border.narrow(cells[border.low, border.high], tolerance * total / parts)
    return [b.found for b in found]


def text_key(text: str = "text", tie: str = "doc_id") -> Column:
    """A sort key of ``KEY_BITS`` bits: the text decides first, then the id."""
    half = KEY_BITS // 2
    upper = F.shiftrightunsigned(F.xxhash64(text), 64 - half)
    return F.shiftleft(upper, half).bitwiseOR(F.shiftrightunsigned(F.xxhash64(tie), 64 - half))


def shard(docs: DataFrame, shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """Give each document a ``shard`` from 0 and a ``slot`` there, from 0 without gaps.

    A document's ``size`` is its text's UTF-8 bytes and 8 more; a null text has no bytes.
    ``docs`` needs ``doc_id`` and ``text`` and keeps all columns and rows, repeated ones and
    null ids too; existing columns named ``size``, ``shard`` or ``slot`` are replaced. With
    fewer documents than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    keyed = docs.drop("size", "shard", "slot").withColumns({"size": size, "_key": text_key()})
    sized = keyed.select(F.col("_key").alias("key"), "size").checkpoint()
    limits = borders(sized, shards, tolerance)
    groups = max(1, math.ceil(sized.count() / (shards * GROUP_ROWS)))

    def place(key: str) -> dict[str, Column]:
        steps = [(F.col(key) >= F.lit(limit)).cast("int") for limit in limits]
        return {"shard": sum(steps, F.lit(0)), "_group": F.pmod(F.xxhash64(key), F.lit(groups))}

    rows = sized.select(*(c.alias(n) for n, c in place("key").items())).groupBy("shard", "_group").count()
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.select("shard", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    order = Window.partitionBy("shard", "_group").orderBy("_key")
    numbered = keyed.withColumns(place("_key")).withColumn("_row", F.row_number().over(order) - 1)
    slot = (F.col("_first") + F.col("_row")).alias("slot")
    kept = [c for c in keyed.columns if c != "_key"]
    return numbered.join(firsts, ["shard", "_group"]).select(*kept, "shard", slot)


def shard_index(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where ``shard`` puts each document, with a checksum of its text (0 for a null text)."""
    return shard(docs.select("doc_id", "text"), shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
