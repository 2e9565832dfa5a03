"""Quality rules for documents: fixed limits, then robust outlier detection.

For each language and source, the minimum covariance determinant method estimates the centre and
covariance of the documents' statistics from the part of them that lies closest together.
Documents too far from that centre, by Mahalanobis distance, are rejected. Few documents tell little
about their source, so its estimate is blended with that of the language, the less the more there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from periodcast.sources.scratch import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.6
CONCENTRATION_STEPS = 4
#: With so many documents, a group's own estimate and that of its language count alike.
EVEN_GROUP = 100
#: Words of an average text that are added to each one, so that short texts do not stand out.
STEADYING_WORDS = 30
#: Least standard deviation of each transformed statistic; some are the same for nearly all texts.
LEAST_SPREAD = {"x0": 0.03, "x1": 0.05, "x2": 0.03, "x3": 0.05}
#: Median of the chi-square distribution with four degrees of freedom, and the largest distance kept.
MEDIAN_DISTANCE = 3.357
LARGEST_DISTANCE = 60.0
AXES = list(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
#: Names of the sums of the statistics and of their products.
SUMS = [*[f"s{i}" for i in range(len(AXES))], *[f"s{i}{j}" for i, j in PAIRS]]


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of each whole text; a null text has zeros.

    ``n_repeat_words`` counts the words in windows of five that occur twice or more in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.trim(F.translate(whole, SPACES, " " * len(SPACES)))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = documents.select(
        "*",
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, " +")).alias("words"),
        F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
    ).drop(text)
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    hashed = counted.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    ).drop("words", "lines")
    # equal windows stand side by side once sorted; only texts that have some are sorted
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    ordered = hashed.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def repeated_start(window: Column, i: Column) -> Column:
        beside = (F.get("placed", i - 1)["hash"] == window["hash"]) | (F.get("placed", i + 1)["hash"] == window["hash"])
        return F.when(beside, window["start"])

    found = ordered.withColumn("starts", F.sort_array(F.array_compact(F.transform("placed", repeated_start)))).drop("placed")
    following = F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1)))
    covered = F.zip_with("starts", following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def _axes() -> list[Column]:
    """Word length, symbols, repeated lines and repeated words, each evened out by a transform."""
    words = F.col("n_words") + STEADYING_WORDS
    return [
        F.log((F.col("word_chars") + 5.5 * STEADYING_WORDS) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from centre ``m*`` with Cholesky factor ``l**``."""
    for i, axis in enumerate(AXES):
        rest = F.col(axis) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"z{i}") ** 2 for i in range(len(AXES))))


def _factored(moments: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance from sums ``s*`` and ``s**`` over ``n`` rows."""
    for i in range(len(AXES)):
        moments = moments.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    for i, j in PAIRS:
        value = F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        if i == j:
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + LEAST_SPREAD[AXES[i]] ** 2)
        else:
            value = value / F.col(f"l{j}{j}")
        moments = moments.withColumn(f"l{i}{j}", value)
    return moments.select("group", "n", *SUMS, *[f"m{i}" for i in range(len(AXES))], *[f"l{i}{j}" for i, j in PAIRS])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates for each ``group`` of ``rows`` with columns ``x*``.

    The start is the median and the quartile range of each statistic. Each concentration step takes
    the documents closest to the last estimate and estimates anew from them. Distances are summed up
    in narrow bands, so a step is one aggregate over the rows, whatever the size of a group.
    """
    quartiles = rows.groupBy("group").agg(
        *[F.percentile_approx(axis, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i, axis in enumerate(AXES)]
    )
    estimates = quartiles.select(
        "group",
        *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(len(AXES))],
        *[
            (((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.35 + LEAST_SPREAD[AXES[i]]) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
            for i, j in PAIRS
        ],
    )
    sums = [F.sum(axis).alias(f"s{i}") for i, axis in enumerate(AXES)]
    sums += [F.sum(F.col(AXES[i]) * F.col(AXES[j])).alias(f"s{i}{j}") for i, j in PAIRS]
    so_far = W.partitionBy("group").orderBy("band").rowsBetween(W.unboundedPreceding, -1)
    for _ in range(CONCENTRATION_STEPS):
        band = F.floor(8 * F.log(F.col("distance") + 0.01)).alias("band")
        bands = _distance(rows.join(estimates.drop("n", *SUMS), "group")).groupBy("group", band).agg(F.count("*").alias("n"), *sums)
        closer = F.coalesce(F.sum("n").over(so_far), F.lit(0))
        core = bands.withColumn("closer", closer).withColumn("all", F.sum("n").over(W.partitionBy("group")))
        core = core.where(F.col("closer") < CORE_SHARE * F.col("all")).groupBy("group")
        estimates = _factored(core.agg(*[F.sum(name).alias(name) for name in ["n", *SUMS]])).checkpoint()
    return estimates


def blended_estimates(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates for each ``own`` group, its mean moments blended with those of its ``shared`` one by ``weight``."""
    means = [(F.col(name) / F.col("n")).alias(name) for name in SUMS]
    own = estimates.select(F.col("group").alias("own"), F.struct(*means).alias("of_own"))
    shared = estimates.select(F.col("group").alias("shared"), F.struct(*means).alias("of_shared"))
    blended = [(F.col("weight") * F.col(f"of_own.{name}") + (1 - F.col("weight")) * F.col(f"of_shared.{name}")).alias(name) for name in SUMS]
    both = groups.join(own, "own").join(shared, "shared")
    return _factored(both.select(F.col("own").alias("group"), F.lit(1).alias("n"), *blended)).drop("n", *SUMS).checkpoint()


def screen_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Judge each document: ``key``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` holds for fewer than 10 words or more than a fifth of them in repeated windows;
    such documents are not kept and take no part in the estimates. Null languages and sources are
    values of their own. Each language and source is judged by its own estimate, blended smoothly with
    that of the language by its number of documents. A document is kept while its distance stays within ``LARGEST_DISTANCE``.
    """
    checkpoint_root(documents.sparkSession)
    named = documents.select(F.col(key), F.col(text), F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")).alias("origin"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_statistics(named, text).withColumn("base_failed", failed).checkpoint()
    own, shared = F.to_json("origin"), F.concat(F.lit("all "), F.to_json(F.struct("origin.lang")))
    axes = [x.alias(axis) for x, axis in zip(_axes(), AXES, strict=True)]
    located = rows.select("*", own.alias("group"), shared.alias("shared"), *axes).drop("origin")
    usable = located.where(~F.col("base_failed")).select("group", "shared", *AXES)
    share = F.count("*") ** 2 / (F.count("*") ** 2 + EVEN_GROUP**2)
    groups = usable.groupBy(F.col("group").alias("own"), "shared").agg(share.alias("weight")).checkpoint()
    either = F.explode(F.array("group", "shared")).alias("group")
    estimates = blended_estimates(groups, robust_estimates(usable.select(either, *AXES)))
    medians = _distance(usable.join(estimates, "group")).select(either, "distance").groupBy("group")
    scales = medians.agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE).alias("scale")).checkpoint()
    of_own, of_shared = (scales.select(F.col("group").alias(name), F.greatest("scale", F.lit(1.0)).alias(f"of_{name}")) for name in ("own", "shared"))
    scale = F.col("of_own") ** F.col("weight") * F.col("of_shared") ** (1 - F.col("weight"))
    scaled = groups.join(of_own, "own").join(of_shared, "shared").select(F.col("own").alias("group"), scale.alias("scale"))
    apart = _distance(located.join(estimates.join(scaled, "group"), "group", "left"))
    relative = F.col("distance") / F.col("scale")
    near = F.coalesce(relative <= LARGEST_DISTANCE, F.lit(True))
    return apart.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        relative.alias("distance"), (~F.col("base_failed") & near).alias("kept"),
    )
