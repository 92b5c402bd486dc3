"""Judge URLs by host and path rules, and the rest by a model learned from the judged ones.

The model is a small set of boosted trees on what the URL looks like: length, depth, share
of digits, entropy, parameters, and how often hosts with the same last labels were blocked.
Counting, boosting and scoring are all column expressions; each boosting step is one
grouped sum over binned URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 12
HOT_SHARE = 1000
"""Host suffixes with over one in so many URLs are sent to all tasks; there are fewer than that."""
MEASURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "suffix_blocked")

Rule = tuple[str, str]
"""Verdict (``allow`` or ``block``) and a host with a path, such as ``example.com/en/``."""


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matched_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule for ``host`` or a parent domain whose path starts ``path``, or null."""
    found = F.lit(None).cast("string")
    for _, text in sorted(rules, key=lambda rule: len(rule[1])):
        host, slash, path = text.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(text)).otherwise(found)
    return found


FOLDS = 5


def with_suffix_counts(urls: DataFrame, folds: int = 1) -> tuple[DataFrame, int, int]:
    """Add ``suffix_n`` and ``suffix_bad``: labelled and blocked URLs with the same last two host labels.

    ``urls`` needs ``host`` and ``blocked`` (0, 1 or null without a label). With several
    ``folds`` it needs ``url``, too: its hash gives the fold, and those of a labelled URL's own
    fold are left out of its counts, so that they don't tell its label. The numbers of all
    labelled and blocked URLs are returned, too. Counts are joined by suffix, but for hot
    suffixes, whose URLs are dealt out evenly.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(folds)).cast("int") if folds > 1 else F.lit(0)
    urls = urls.withColumns({"_suffix": F.substring_index("host", ".", -2), "_fold": fold})

    def per_fold(test: str) -> Column:
        return F.array(*(F.count_if(F.expr(test) & (F.col("_fold") == i)) for i in range(folds)))

    sums = F.count("*").alias("_all"), per_fold("blocked IS NOT NULL").alias("_n"), per_fold("blocked = 1").alias("_bad")
    counts = urls.groupBy("_suffix").agg(*sums).checkpoint()
    total, n, bad = (x or 0 for x in counts.agg(F.sum("_all"), F.sum(_total("_n")), F.sum(_total("_bad"))).first())
    is_hot = F.col("_all") * HOT_SHARE > total
    hot = counts.where(is_hot).select("_suffix", F.col("_n").alias("_hot_n"), F.col("_bad").alias("_hot_bad"))
    rest = counts.where(~is_hot).select(F.col("_suffix").alias("_key"), "_n", "_bad")
    alone = F.concat(F.lit("/"), F.monotonically_increasing_id())  # no host has a slash
    keyed = urls.join(F.broadcast(hot), "_suffix", "left").withColumn("_key", F.when(F.col("_hot_n").isNull(), F.col("_suffix")).otherwise(alone))
    own = F.when(F.col("blocked").isNotNull() & F.lit(folds > 1), F.col("_fold"))

    def others(counted: Column) -> Column:
        return _total(counted) - F.coalesce(F.get(counted, own), F.lit(0))

    found = keyed.join(rest, "_key", "left").withColumns(
        {"suffix_n": others(F.coalesce("_hot_n", "_n")), "suffix_bad": others(F.coalesce("_hot_bad", "_bad"))}
    )
    return found.drop("_key", "_suffix", "_fold", "_hot_n", "_hot_bad", "_n", "_bad"), n, bad


def _total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)


def _measures(usual: float) -> dict[str, Column]:
    """``usual`` is the share blocked of all labelled URLs."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    signs = F.filter(F.split(url, ""), lambda c: c != "")

    def share(sign: Column) -> Column:
        return F.size(F.filter(signs, lambda c: c == sign)) / size

    return {
        "length": F.length(url),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]+", "")) / size,
        "entropy": -F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c))),
        "parameters": F.length(F.regexp_replace(url, "[^?&]+", "")),
        "labels": F.size(F.split("host", "[.]")),
        "suffix_blocked": (F.col("suffix_bad") + 2 * usual) / (F.col("suffix_n") + 2),
    }


class UrlModel:
    """Boosted trees over binned measures; ``trees`` map a node (1 is the root, then 2k and
    2k + 1) to its split (measure, last bin on the left) or to what a leaf adds."""

    def __init__(self, share: float) -> None:
        self.share = share
        self.edges: dict[str, list[float]] = {m: [] for m in MEASURES}
        self.trees: list[dict[int, tuple[str, int] | float]] = []

    def binned(self, urls: DataFrame) -> DataFrame:
        """Replace each measure by its bin."""
        measured = urls.withColumns(_measures(self.share))
        bins = {m: sum(((F.col(m) > e).cast("int") for e in self.edges[m]), F.lit(0)) for m in MEASURES}
        return measured.withColumns(bins)

    def margin(self) -> Column:
        """Log odds of a block beyond those of all labelled URLs.

        Above 0, a URL is likelier blocked than allowed if as many labels say either.
        """
        return sum((_descend(tree, 1, leaf=lambda k, t=tree: F.lit(t[k])) for tree in self.trees), F.lit(0.0))


def _descend(tree: dict, node: int, leaf) -> Column:
    split = tree.get(node)
    if not isinstance(split, tuple):
        return leaf(node)
    left, right = (_descend(tree, child, leaf) for child in (2 * node, 2 * node + 1))
    return F.when(F.col(split[0]) <= split[1], left).otherwise(right)


def fit(labelled: DataFrame, n: int, bad: int, trees: int = 8, depth: int = 3, rate: float = 0.4) -> UrlModel:
    """Learn from the ``n`` rows of ``labelled``, of which ``bad`` are blocked.

    It needs ``url``, ``path``, ``blocked`` (0 or 1) and the columns of ``with_suffix_counts``.
    All rows count. Equal rows of bins are summed first, and the boosting steps read only
    those sums. Without rows the model has no trees and blocks nothing.
    """
    model = UrlModel((bad + 1) / (n + 2))
    if not n:
        return model
    measured = labelled.withColumns(_measures(model.share))
    at = [i / BINS for i in range(BINS + 1)]
    cuts = measured.agg(*(F.percentile_approx(m, at, 1000).alias(m) for m in MEASURES)).first()
    for m in MEASURES:  # borders lie halfway, so that a value unseen so far joins the nearer one
        values = sorted(set(cuts[m]))
        model.edges[m] = [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]
    cells = (
        model.binned(labelled).groupBy(*MEASURES).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad")).checkpoint()
    )
    for _ in range(trees):
        tree: dict[int, tuple[str, int] | float] = {}
        chance = 1 / (1 + (1 / model.share - 1) * F.exp(-model.margin()))
        slopes = cells.withColumns({"g": F.col("bad") - F.col("n") * chance, "h": F.col("n") * chance * (1 - chance)})
        for level in range(depth + 1):
            node = _descend(tree, 1, leaf=F.lit)
            each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in MEASURES)))
            sums = (
                slopes.select(node.alias("node"), each.alias("at"), "g", "h")
                .groupBy("node", "at.measure", "at.bin")
                .agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
                .collect()  # at most one row for each node, measure and bin
            )
            for leaf in {r["node"] for r in sums if r["node"] >> level}:
                tree[leaf] = _best_split([r for r in sums if r["node"] == leaf], split=level < depth, rate=rate)
        model.trees.append(tree)
    return model


def _best_split(sums: list, split: bool, rate: float) -> tuple[str, int] | float:
    """The cut that explains the slopes best, or the leaf's value if none helps."""
    of = {m: sorted((r["bin"], r["g"], r["h"]) for r in sums if r["measure"] == m) for m in MEASURES}
    g, h = (sum(row[i] for row in of[MEASURES[0]]) for i in (1, 2))
    best, found = g * g / (h + 1) + 1e-6, None
    for measure in MEASURES if split else ():
        left_g = left_h = 0.0
        for at, one_g, one_h in of[measure][:-1]:
            left_g, left_h = left_g + one_g, left_h + one_h
            gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1)
            if gain > best:
                best, found = gain, (measure, at)
    return found or rate * g / (h + 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    URLs under a rule get its verdict and are what the model learns from; it judges the
    others. ``pages`` needs ``url`` and keeps its other columns and all rows; columns with the
    names of the added ones are replaced. A null URL or one without ``://`` has no host and
    path and is judged by the model.
    """
    verdicts = {text: verdict for verdict, text in rules}
    if len(verdicts) < len(rules) or {*verdicts.values()} - {"allow", "block"}:
        raise ValueError("each rule needs a verdict of its own, allow or block")
    parts = with_parts(pages.drop("host", "path", "rule", "verdict")).withColumn("rule", matched_rule(rules))
    blocked = F.col("rule").isin([text for text, verdict in verdicts.items() if verdict == "block"])
    blocked = F.when(F.col("rule").isNotNull(), blocked.cast("int"))
    added = F.struct(*(F.col(c) for c in parts.columns)).alias("_row")
    urls, n, bad = with_suffix_counts(parts.select(added, "url", "host", "path", blocked.alias("blocked")), FOLDS)
    model = fit(urls.where("blocked is not null"), n, bad)
    scored = model.binned(urls).withColumn("_margin", model.margin())
    decided = F.coalesce(F.col("blocked") == 1, F.col("_margin") > 0)
    return scored.select(F.when(decided, "block").otherwise("allow").alias("verdict"), "_row").select("_row.*", "verdict")
