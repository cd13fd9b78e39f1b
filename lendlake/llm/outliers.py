"""Reject documents whose text statistics lie far from those of their language and source.

Statistics of each text are transformed to be roughly symmetric. For every language and
source, a minimum-covariance-determinant estimate describes the bulk: starting from
medians, concentration steps refit mean and covariance to the half of the documents
nearest by Mahalanobis distance. Documents far from that bulk are rejected, together with
those that fail two plain rules. Where a source has too few documents for an estimate, that of
the language counts, or else that of all documents. Everything runs as DataFrame operations, and each step
aggregates a few numbers per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.spans import bind
from lendlake.llm.tables import read_text_table
from lendlake.sources.sinks import cut_lineage

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats")
#: Bits that a window's place takes beside its hash, in texts short enough for that.
PLACE_BITS = 13
#: Refits of each group's estimate.
STEPS = 3
#: Documents a group needs before its own estimate counts; the others are held to that of a wider group.
LEAST = 50
#: Variance added to every statistic; smaller differences do not make a document odd.
FLOOR = 0.2
#: Squared distance beyond which a document is rejected. Far above the chi-squared tails, as clean texts have long ones.
CUTOFF = 70.0


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated(words: Column, long: bool) -> Column:
    """Positions of 3-word windows that occur more than once, each written as its first word's place.

    Sorting brings equal windows together. In a text of up to 2^PLACE_BITS words, a window's hash and place
    share one number, which sorts faster; in a ``long`` one they stand side by side.
    """

    def window(i: Column) -> Column:
        key = F.xxhash64(F.lit(0), F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(key.alias("key"), i.alias("place")) if long else F.shiftleft(key, PLACE_BITS).bitwiseOR(i.cast("long"))

    def equal(one: Column, other: Column) -> Column:
        return one["key"] == other["key"] if long else F.shiftright(one.bitwiseXOR(other), PLACE_BITS) == 0

    def twice(order: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            return F.coalesce(equal(w, F.get(order, i)), F.lit(False))

        return F.filter(order, lambda w, i: same(w, i + 1) | same(w, i - 1))

    found = bind(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)), twice)
    places = F.transform(found, lambda w: w["place"].cast("long") if long else w.bitwiseAND((1 << PLACE_BITS) - 1))
    return F.coalesce(places, F.array().cast("array<long>"))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more."""
    places = F.when(F.size(words) > 1 << PLACE_BITS, _repeated(words, long=True)).otherwise(_repeated(words, long=False))
    covered = bind(places, lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))
    return F.when(F.size(words) >= 4, covered).otherwise(0)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that describe a text; a null text has none of anything."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    solid = F.length(text) - _count_of(text, BLANK)
    words = F.when(solid > 0, F.split(F.btrim(text, F.lit(BLANK)), r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANK))) > 0)
    counted = bind(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    return {
        "counted": counted,
        "word_chars": solid.cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def features() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1)).cast("double")
    return {
        "length": F.log1p("n_words"),
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / words),
        "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / words),
    }


def with_factor(groups: DataFrame, names: tuple[str, ...] = FEATURES, floor: float = FLOOR) -> DataFrame:
    """Replace each group's covariance by its Cholesky factor.

    ``floor`` is added to the variances, so that a statistic that never varies can't make the matrix singular.
    """
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            left = F.col(f"{a}_{b}") + (floor if i == j else 0.0)
            for c in names[:j]:
                left = left - F.col(f"{a}_{c}") * F.col(f"{b}_{c}")
            value = F.sqrt(F.greatest(left, F.lit(floor / 10))) if i == j else left / F.col(f"{b}_{b}")
            groups = groups.withColumn(f"{a}_{b}", value)
    return groups


def with_distance(rows: DataFrame, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Add the squared Mahalanobis distance to rows that carry their group's mean and factor."""
    solved: list[str] = []
    for i, a in enumerate(names):
        left = F.col(a) - F.col(f"mean_{a}")
        for b in names[:i]:
            left = left - F.col(f"{a}_{b}") * F.col(f"solved_{b}")
        rows = rows.withColumn(f"solved_{a}", left / F.col(f"{a}_{a}"))
        solved.append(f"solved_{a}")
    return rows.withColumn("distance", sum((F.col(c) * F.col(c) for c in solved), F.lit(0.0))).drop(*solved)


def bulk_of_groups(rows: DataFrame, keys: tuple[str, ...], names: tuple[str, ...] = FEATURES, steps: int = STEPS) -> DataFrame:
    """Mean and covariance factor of the bulk of each group, with its size."""
    median = rows.groupBy(*keys).agg(F.count("*").alias("size"), *(F.percentile_approx(c, 0.5, 1000).alias(f"mean_{c}") for c in names))
    spread = _joined(rows, median, keys).groupBy(*keys).agg(*(F.percentile_approx(F.abs(F.col(c) - F.col(f"mean_{c}")), 0.5, 1000).alias(f"mad_{c}") for c in names))
    scales = [(F.pow(1.4826 * F.col(f"mad_{a}"), 2) if a == b else F.lit(0.0)).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    groups = cut_lineage(with_factor(_joined(median, spread.select(*keys, *scales), keys)))
    for _ in range(steps):
        near = with_distance(_joined(rows, groups, keys))
        half = near.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        chosen = _joined(near.select(*keys, *names, "distance"), half, keys).where("distance <= half")
        fitted = chosen.groupBy(*keys).agg(
            *(F.avg(c).alias(f"mean_{c}") for c in names), *(F.covar_pop(a, b).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1])
        )
        groups = cut_lineage(with_factor(_joined(groups.select(*keys, "size"), fitted, keys)))
    return groups


def nearest_bulk(rows: DataFrame, keys: tuple[str, ...], least: int = LEAST) -> DataFrame:
    """For each group of ``rows``, the bulk of the narrowest group around it that has ``least`` rows within the plain rules.

    Groups widen by leaving out the last key, up to all rows together.
    """
    sound = rows.where(~F.col("base_failed"))
    open_groups, settled = cut_lineage(rows.select(*keys).distinct()), []
    for width in range(len(keys), -1, -1):
        bulk = cut_lineage(bulk_of_groups(sound, keys[:width]).where(F.col("size") >= least))
        settled.append(_joined(open_groups, bulk.drop("size"), keys[:width]))
        open_groups = cut_lineage(_joined(open_groups, bulk.select(*keys[:width]), keys[:width], "left_anti"))
        if open_groups.isEmpty():
            break
    return cut_lineage(reduce(DataFrame.unionByName, settled))


def _joined(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on keys that may be null."""
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"other_{k}"))
    return left.join(right.withColumnsRenamed({k: f"other_{k}" for k in keys}), match, how).drop(*(f"other_{k}" for k in keys))


def judge_quality(docs: DataFrame, keys: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF, least: int = LEAST) -> DataFrame:
    """Statistics and verdict for every row of ``docs``: ``doc_id``, counts, ``base_failed``, ``distance``, ``kept``.

    Fails: under 50 words, or over half of the words in repeated 3-word windows. ``distance`` is
    the squared Mahalanobis distance from the bulk of the row's group. Null keys form groups of their
    own. Rows of a group of fewer than ``least`` are held to the next wider group: all but the last key, and so on,
    at last all rows. If even these are fewer, there is no bulk, and the distance is null. Null and empty texts have no words and
    fail; repeated rows are judged each; other columns are ignored.
    """
    stats = text_statistics(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keys, *(c.alias(name) for name, c in stats.items()))
    rows = rows.select("doc_id", *keys, F.col("counted.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("counted.r").cast("long").alias("n_repeat_words"))
    rows = cut_lineage(rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumns(features()))
    judged = with_distance(_joined(rows, nearest_bulk(rows, keys, least), keys, "left"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return judge_quality(read_text_table(spark, base, "documents"))
