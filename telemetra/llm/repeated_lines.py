"""Lines that many documents share, found with levelled runs of line hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import stage
from telemetra.sources.tables import table_path

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2
BLANKS = " \t\n\x0b\f\r"
NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z as a-z."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


class LineRuns:
    """Line hashes seen so far, as sorted runs on levels.

    A run has a row per line: its 128-bit hash (a, b), in how many documents it was
    (docs) and the largest of their ids (last). A new batch makes a run on level 0;
    ``FANOUT`` runs of a level are merged into one on the next. Batches must come in
    falling order of document ids and not share any. So a line that already has
    enough documents never changes again, and a new batch leaves it out of its run.
    """

    def __init__(self, min_docs: int) -> None:
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    @staticmethod
    def _sorted(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
        return stage(merged.sortWithinPartitions("a", "b"), "run")

    def common(self) -> DataFrame | None:
        """Lines with enough documents, over all runs."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.max("last").alias("last")).where(F.col("docs") >= self.min_docs).select("a", "b", "last")

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (a, b, id), one row per line and document or more."""
        known = self.common()
        if known is not None:
            lines = lines.join(known, ["a", "b"], "left_anti")
        run = self._sorted(lines.distinct().select("a", "b", F.lit(1).cast("long").alias("docs"), F.col("id").alias("last")))
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FANOUT:
                break
            full, self.levels[level] = self.levels[level], []
            rows = full[0]
            for other in full[1:]:
                rows = rows.union(other)
            run = self._sorted(rows)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` (doc_id, text and any others) with the repeated lines taken out of
    ``text``, and ``lines``, a struct of total and dropped.

    Lines are compared without white space at their ends and with A-Z as a-z. Those
    of ``min_chars`` characters or more that occur in ``min_docs`` documents stay only
    in the one with the largest doc_id, there as often as they are. A null text is one
    empty line. Rows that share a doc_id are one document. Rows without a doc_id are
    one document too, which comes before all others. An older column named ``lines`` is
    replaced.
    """
    docs = docs.drop("lines")
    text, key = F.coalesce("text", F.lit("")), F.col("key")
    docs = docs.withColumn("text", text)
    row = [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("row")]
    lines = docs.select(*row, F.posexplode(F.split("text", "\n")).alias("place", "line")).select("id", "row", "place", line_key(F.col("line")).alias("key"))
    lines = lines.where(F.length("key") >= min_chars).select("id", "row", "place", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
    lines = stage(lines, "lines")

    bounds = lines.agg(F.percentile_approx("id", [k / BATCHES for k in range(1, BATCHES)])).first()[0] or []
    runs = LineRuns(min_docs)
    top = None
    for low in [*sorted(set(bounds), reverse=True), None]:
        batch = lines if low is None else lines.where(F.col("id") > low)
        runs.add((batch if top is None else batch.where(F.col("id") <= top)).select("a", "b", "id"))
        top = low
    common = stage(runs.common(), "common")

    dropped = lines.join(common, ["a", "b"]).where("id < last").groupBy("id", "row").agg(F.collect_set("place").alias("dropped"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    rows = docs.select(others, "text", F.struct(*row).alias("lines")).alias("d")
    rows = rows.join(dropped.alias("x"), (F.col("d.lines.id") == F.col("x.id")) & (F.col("d.lines.row") == F.col("x.row")), "left")
    # ``parts`` is a column of its own, as a function within transform() would run for each line.
    rows = rows.select("d.*", F.col("x.dropped").alias("dropped")).withColumn("parts", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda k: F.get("parts", k)), "\n"))
    counts = F.struct(F.size("parts").cast("long").alias("total"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("dropped"))
    return rows.select(*(kept.alias("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns), counts.alias("lines"))


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines dropped from each stored document, and a digest of what stays."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
