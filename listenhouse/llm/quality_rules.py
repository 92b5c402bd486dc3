"""Keep documents that read like a trusted part of the corpus.

Words and pairs of neighbouring words are hashed to a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted documents and one over the
whole corpus. A document's score is the mean log ratio of the two over its own n-grams, and
every document with a score under a fixed threshold goes. Plain rules go first: very
short texts and texts that mostly repeat themselves fail.

All work is done by built-in functions on arrays of word hashes, within each row.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
ROW_BITS = 12
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_SCORE = -0.1
SPACE = r"[\x20\x09-\x0D]"


def _with_hashes(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, the hashes ``_one`` of each word and ``_two`` of it and the next."""
    split = F.split(F.coalesce(F.col("text"), F.lit("")), f"{SPACE}+")
    return (
        docs.withColumn("_words", F.filter(split, lambda w: w != ""))
        .withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_two", _joined("_one", 1))
    )


def _joined(hashes: str, step: int) -> Column:
    """Each hash with the one ``step`` places on; at the end, where there is none, alone."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + step)))


def _buckets() -> Column:
    return F.transform(F.concat("_one", "_two"), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _bit(doc_id: str) -> dict[str, Column]:
    """Where a bitmap in ``1 << ROW_BITS`` rows marks an id."""
    h = F.xxhash64(doc_id)
    return {"_row": F.shiftrightunsigned(h, 64 - ROW_BITS), "_at": F.pmod(h, F.lit(1 << 15))}


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The texts of the documents whose ``doc_id`` is in ``trusted``.

    A bitmap of fixed size lets almost only these through, so other texts stay where they are.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    bitmap = ids.withColumns(_bit("doc_id")).groupBy("_row").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    found = docs.select("doc_id", "text").withColumns(_bit("doc_id")).join(F.broadcast(bitmap), "_row")  # 16 MB at most
    byte = F.conv(F.hex(F.substr("_bits", F.expr("cast(_at div 8 + 1 as int)"), F.lit(1))), 16, 10).cast("int")
    likely = found.where(F.getbit(byte, F.pmod("_at", F.lit(8)).cast("int")) == 1)
    # The same plan at every size: moving these texts is bounded by their share of the corpus.
    return likely.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi").select("text")


def _bucket_counts(texts: DataFrame) -> dict[int, int]:
    counts = _with_hashes(texts.select("text")).select(F.explode(_buckets()).alias("bucket")).groupBy("bucket").count()
    return dict(counts.collect())  # at most BUCKETS rows


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log ratio of its share in the trusted documents and in all.

    ``trusted`` holds the ``doc_id`` of trusted documents. With none, all weights are 0.
    """
    good = _bucket_counts(trusted_texts(docs, trusted))
    weights = [0.0] * BUCKETS
    if good:
        every = _bucket_counts(docs)
        good_total, total = sum(good.values()), sum(every.values())
        for bucket, count in every.items():
            # The corpus' own share, worth one trusted n-gram in a bucket, smooths small counts.
            share = count / total
            weights[bucket] = log((good.get(bucket, 0) + BUCKETS * share) / (good_total + BUCKETS) / share)
    return weights


def measure(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Add each document's counts, its ``score`` and the verdicts ``base_failed`` and ``kept``.

    ``docs`` needs ``text`` and keeps its other columns and all rows; a null text has no
    words and fails. Added, in place of columns of these names: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``score``, ``kept``.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")  # folded to a constant
    summed = F.aggregate(_buckets(), F.lit(0.0), lambda total, b: total + F.get(table, b))
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c not in added]
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    hashed = (
        _with_hashes(docs.select(*kept))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("score", F.when(F.col("n_words") > 0, summed / (2 * F.col("n_words"))).otherwise(0.0))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_four", _joined("_two", 2))
        .withColumn("_windows", F.slice(_joined("_four", 4), 1, F.greatest(F.size("_four") - (WINDOW - 1), F.lit(0))))
        .select(*kept, *added[:4], "score", "_windows")
    )
    again = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.filter(
        "_placed",
        lambda w, i: (F.get(F.col("_placed"), i - 1)["h"] == w["h"]) | (F.get(F.col("_placed"), i + 1)["h"] == w["h"]),
    )
    steps = F.transform("_starts", lambda s, i: F.least(F.coalesce(F.get(F.col("_starts"), i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    counted = (
        hashed.withColumn("_placed", F.when(again, placed))
        .withColumn("_starts", F.array_sort(F.transform(twins, lambda w: w["i"])))
        .withColumn("_covered", F.aggregate(steps, F.lit(0), lambda total, s: total + s))
        .withColumn("n_repeat_words", F.coalesce("_covered", F.lit(0)).cast("long"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    verdict = F.struct(failed.alias("base_failed"), (~failed & (F.col("score") >= LEAST_SCORE)).alias("kept"))
    # A filter on the verdict must not move below the columns it is made of: they would be
    # computed again for each use. It can't pass an explode.
    return counted.withColumn("_verdict", F.explode(F.array(verdict))).select(*kept, *added[:5], "_verdict.base_failed", "score", "_verdict.kept")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``measure`` with weights counted over ``docs``; documents labelled as good are trusted."""
    return measure(docs, bucket_weights(docs, labels.where("quality = 1")))
