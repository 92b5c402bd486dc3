"""Token ids of a corpus in ORC files, in document order.

ORC suits token ids: its stripes can be read by different tasks, integer columns are
run-length encoded, row indexes and a Bloom filter on the document id let a reader skip
what it doesn't ask for. Each row also holds the position of its first token in its file,
so a token's place in the whole corpus needs only the files' totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenhouse.llm.subwords import encoder
from listenhouse.llm.textbatches import runs

def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int | None = None) -> None:
    """Encode whole texts and write their ids below ``path``, which must not exist.

    Rows are in ascending ``doc_id`` order, null ids first, across the files in the order of
    their ``file`` number. Rows of one id may lie in several files, so that a common id
    doesn't fill one task. A null or empty text is ``end_id`` alone. ``docs`` has ``doc_id``
    and ``text``; other columns are ignored.
    """
    n = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(n, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for run in runs(batches, "text"):
            ids, starts = encoder(tokenizer).encode_with_end(run.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(starts[:-1] + written),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32))),
                ],
                names=["doc_id", "start_in_file", "ids"],
            )
            written += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        ordered.mapInArrow(encode, f"doc_id {kind}, start_in_file long, ids array<int>")
        .select(F.spark_partition_id().alias("file"), "*")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files`` with ``start``, the number of ids before them in all files."""
    rows = spark.read.orc(path)
    totals = rows.groupBy("file").agg(F.max(F.col("start_in_file") + F.size("ids")).alias("tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    bases = totals.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    # One row for each file, so the ids stay where they are.
    return rows.join(F.broadcast(bases), "file").select("doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "ids")


def token_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            ends = lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
            lengths = np.diff(np.array(ends, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
