"""Document quality: fixed rules, and robust outliers per language and source."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.words import WORD
from telemetra.session import stage
from telemetra.sources.tables import table_path

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Texts are judged among those of their language and source (level 0), else of their
# language (1, source is null), else among all (2, both are null).
OWN, GROUP = ["lang", "source"], ["level", "lang", "source"]
FEATURES = ("word_length", "symbols", "repeats")
# Spread that any group is granted per feature, so that one constant value is no rule.
LEAST_SPREAD = (0.06, 0.08, 0.08)
# Quantiles of the chi-squared distribution with three degrees of freedom.
CHI2_HALF, CHI2_CUT = 2.366, 25.9
MIN_GROUP = 30
# Half of fewer texts doesn't span the features.
MIN_TEXTS = 8
MAX_STEPS = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any others) with ``stats``, a struct of n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words (long). A null text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words inside any run of five words that occurs in the
    text twice or more. Columns that a later lambda reads are built step by step, as
    an expression inside a lambda would run for every element. An older column named
    ``stats`` is replaced.
    """
    docs = docs.drop("stats")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAP))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(WORD)))
    rows = docs.select(row, F.struct(words.alias("words"), lines.alias("lines"), F.regexp_count("text", F.lit(SYMBOLS)).alias("symbols")).alias("stats"))
    base = F.struct(
        F.size("stats.words").cast("long").alias("n_words"),
        F.length(F.array_join("stats.words", "")).cast("long").alias("word_chars"),
        F.coalesce("stats.symbols", F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("stats.lines") - F.size(F.array_distinct("stats.lines"))).cast("long").alias("n_dup_lines"),
        F.transform("stats.words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rows = rows.select("row", base.alias("stats")).withColumn("hashes", F.col("stats.hashes"))
    places = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(places, lambda k: F.xxhash64(*(F.get("hashes", k + i) for i in range(WINDOW))))
    rows = rows.select("row", "stats", runs.alias("runs"))
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.array_sort(F.transform("runs", lambda r, k: F.struct(r.alias("run"), k.alias("place")))))
    rows = rows.select("row", "stats", ordered.alias("ordered"))
    twice = F.filter("ordered", lambda x, k: (F.get("ordered", k - 1)["run"] == x["run"]) | F.coalesce(F.get("ordered", k + 1)["run"] == x["run"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["place"], x["place"] + WINDOW - 1))))
    repeated = F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(F.size(covered)).cast("long")
    kept = [F.col(f"stats.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")]
    return rows.select(*(F.col(f"row.`{c}`") for c in docs.columns), F.struct(*kept, repeated.alias("n_repeat_words")).alias("stats"))


def _vector() -> list[Column]:
    """Statistics that are near normal within a group. Fifty words of the group's
    ``usual`` length are added to each text, so that short ones don't scatter more
    than long ones."""
    words = F.col("stats.n_words") + 50
    return [
        F.log((F.col("stats.word_chars") + 50 * F.col("usual")) / words).alias("word_length"),
        F.sqrt(F.col("stats.n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("stats.n_repeat_words") / words).alias("repeats"),
    ]


def _distance(center: list[Column], cov: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by Cholesky decomposition and forward substitution."""
    size, lower, solved = len(center), {}, []
    for i in range(size):
        for j in range(i + 1):
            rest = cov[i, j] - reduce(add, (lower[i, k] * lower[j, k] for k in range(j)), F.lit(0.0))
            lower[i, j] = F.sqrt(rest) if i == j else rest / lower[j, j]
        solved.append((F.col(FEATURES[i]) - center[i] - reduce(add, (lower[i, k] * solved[k] for k in range(i)), F.lit(0.0))) / lower[i, i])
    return reduce(add, (x * x for x in solved))


def _same_group(a: str, b: str, columns: list[str] = GROUP) -> Column:
    return reduce(lambda x, y: x & y, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns))


def _at_level(level: Column) -> Column:
    return F.struct(level.alias("level"), F.when(level < 2, F.col("lang")).alias("lang"), F.when(level < 1, F.col("source")).alias("source"))


def _groups(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each language and source (lang, source) the ``group`` that its texts are judged
    in, the narrowest of at least 30 texts, and all such groups that they are part of."""
    sizes = stage(usable.groupBy(*OWN).agg(F.count("*").alias("n")), "sizes")
    wider = sizes.groupBy("lang").agg(F.sum("n").alias("of_lang"))
    level = F.when(F.col("n") >= MIN_GROUP, 0).when(F.col("of_lang") >= MIN_GROUP, 1).otherwise(2)
    judged = sizes.alias("r").join(wider.alias("e"), _same_group("r", "e", ["lang"])).select("r.*", level.alias("level"))
    judged = stage(judged.select(*OWN, _at_level(F.col("level")).alias("group")), "groups")
    parts = judged.select(*OWN, F.explode(F.array(*(_at_level(F.lit(k)) for k in range(3)))).alias("group"))
    return judged, stage(parts.join(judged.select("group").distinct(), "group", "left_semi"), "parts")


def _measured(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with their distance from their group's estimate."""
    cov = {(i, j): F.col(f"e.c{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(3) for j in range(i + 1)}
    distance = _distance([F.col(f"e.m{i}") for i in range(3)], cov)
    return rows.alias("r").join(estimates.alias("e"), _same_group("r", "e"), "left").select("r.*", distance.alias("distance"))


def _half_way(measured: DataFrame) -> DataFrame:
    return measured.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, F.lit(1000)).alias("half"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group.

    ``rows`` has level, lang, source and the features. From the medians and the spread of
    the middle half on, each step takes the mean and covariance of the half of the
    rows that lie closest to the last estimate, which never raises the determinant.
    It ends when the summed log determinants stand still. The result also has each
    group's size and median distance, which brings the distances to scale.
    """
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], F.lit(1000)).alias(f"q{i}") for i, c in enumerate(FEATURES)]
    first = rows.groupBy(*GROUP).agg(*quartiles)
    estimates = first.select(*GROUP, *(F.get(f"q{i}", 1).alias(f"m{i}") for i in range(3)), *(F.lit(0.0).alias(f"c{i}{j}") if i != j else F.pow((F.get(f"q{i}", 2) - F.get(f"q{i}", 0)) / 1.35, 2).alias(f"c{i}{i}") for i in range(3) for j in range(i + 1)))
    estimates, last = stage(estimates, "estimates"), None
    for _ in range(MAX_STEPS):
        measured = stage(_measured(rows, estimates), "distances")
        near = measured.alias("r").join(_half_way(measured).alias("e"), _same_group("r", "e")).where("distance <= half").select("r.*")
        moments = [F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)] + [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in range(3) for j in range(i + 1)]
        estimates = stage(near.groupBy(*GROUP).agg(*moments), "estimates")
        a, b, c = (F.col(f"c{i}{i}") + LEAST_SPREAD[i] ** 2 for i in range(3))
        d, e, f = F.col("c10"), F.col("c20"), F.col("c21")
        size = estimates.agg(F.sum(F.log(a * b * c + 2 * d * e * f - a * f * f - b * e * e - c * d * d))).first()[0]
        if last is not None and size > last - 0.01 * abs(last) - 0.01:
            break
        last = size
    sizes = _measured(rows, estimates).groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, F.lit(1000)).alias("half"), F.count("*").alias("rows"))
    return stage(estimates.alias("r").join(sizes.alias("e"), _same_group("r", "e")).select("r.*", "half", "rows"), "estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, source, ``stats`` of text_statistics and any others) with
    ``quality``, a struct of base_failed and kept.

    Texts of under ten words and those with over 20 % of their words in repeated runs
    fail. Of the rest, those far from their language and source in word length,
    symbols and repetition are not kept either. Where these are under 30 texts, they are
    judged among all texts of their language, or among all texts if that has under 30
    too. Null languages and sources are groups too. The table is read four times. An older
    column named ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    failed = (F.col("stats.n_words") < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("stats.n_words"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), failed.alias("failed"), *OWN, "stats")
    judged, parts = _groups(rows.where(~F.col("failed")))
    place = lambda rows, groups, how: rows.alias("r").join(groups.alias("e"), _same_group("r", "e", OWN), how).select(*(f"r.{c}" for c in rows.columns if c not in OWN), "e.group.*")
    known = place(rows.where(~F.col("failed")).select(*OWN, "stats"), parts, "inner")
    length = F.percentile_approx(F.col("stats.word_chars") / F.col("stats.n_words"), 0.5, F.lit(1000))
    usual = stage(known.groupBy(*GROUP).agg(length.alias("usual")), "lengths")
    vectors = lambda rows: rows.alias("r").join(usual.alias("e"), _same_group("r", "e"), "left").select("r.*", "usual").select(*(c for c in rows.columns if c != "stats"), *_vector())
    estimates = robust_estimates(stage(vectors(known), "vectors"))
    scale = estimates.select(*GROUP, "half", "rows")
    measured = _measured(vectors(place(rows, judged, "left")), estimates).alias("r").join(scale.alias("e"), _same_group("r", "e"), "left")
    cut = CHI2_CUT * F.greatest(F.col("half") / CHI2_HALF, F.lit(1.0))
    usual = F.coalesce((F.col("e.rows") < MIN_TEXTS) | (F.col("distance") <= cut), F.lit(True))
    quality = F.struct(F.col("r.failed").alias("base_failed"), (~F.col("r.failed") & usual).alias("kept"))
    return measured.select(*(F.col(f"r.row.`{c}`") for c in docs.columns), quality.alias("quality"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of each stored document."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", "lang", "source")
    measured = stage(text_statistics(docs).drop("text"), "statistics")
    return judge_quality(measured).select("doc_id", "stats.*", "quality.*")
