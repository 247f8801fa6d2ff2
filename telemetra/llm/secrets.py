"""Secrets in texts: known formats, and strings of high sliding-window entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import table_path

# Formats of secrets: an assignment to a telling name, an access key id, a hex string.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
MIN_ASSIGNED = 6

WINDOW = 20
# Strings worth measuring, with the bits per character that a secret's best window reaches.
# All but one in thirty or fewer random strings of 20 characters of a class reach its limit.
CLASS_BITS = (
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^([a-z]+|[A-Z]+)$", 3.28),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.4),
    (r"^[A-Za-z]+$", 3.62),
    (r"^[A-Za-z0-9]+$", 3.68),
)
# With signs, which paths and addresses have too.
OTHER_BITS = 3.9
# Long words reach the limits of letters, but have more vowels than random letters.
LETTERS, VOWELS, VOWEL_PERCENT = r"^[A-Za-z]+$", r"[AEIOUaeiou]", 30
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
# Harmless strings that look random: UUIDs, paths and names in several parts, placeholders.
# Its repeats give nothing back, so strings of any number of parts need no deep stack.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[a-z]*+([/_=-]++([a-z]++|[0-9]++)?+)++$|example|placeholder|x{6}"


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches in order, as structs of start, end (code points) and value, the
    matched ``group``. The texts between the matches give their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def best_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    characters in a row of an ASCII string; 0 if it is shorter.

    One pass keeps the characters' counts in the window and the sum of
    count * log2(count), and changes both only for the character that comes in and
    the one that goes out.
    """
    codes = F.transform(F.split(value, ""), F.ascii)
    pairs = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("old"))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"))

    def step(state: Column, pair: Column) -> Column:
        new, old = pair["new"], pair["old"]
        of_new, of_old = F.get(state["counts"], new), F.get(state["counts"], old)
        same = new == old
        total = F.when(same, state["sum"]).otherwise(
            state["sum"] + _weight(of_new + 1) - _weight(of_new) + F.when(old < 0, F.lit(0.0)).otherwise(_weight(of_old - 1) - _weight(of_old))
        )
        counts = F.when(same, state["counts"]).otherwise(F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int")))
        seen = state["seen"] + 1
        bits = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("sum"), seen.alias("seen"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.slice(pairs, F.lit(1), F.size(codes)), start, step, lambda state: state["best"])


def _tagged(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _text(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any others) with ``secrets``, a struct of the arrays known
    and entropy, each of structs (start, order, kind, end) in code points.

    ``known`` holds matches of the formats assign, access and hex, which may overlap.
    ``entropy`` adds strings of letters, digits and signs whose best window is random
    enough for its characters, unless they touch a known one, are on the allow-list or
    have as many vowels as words.
    A null text is empty. Rows are independent, so repeated ones get equal results.
    An older column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(_found(text, ASSIGN, 1), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    known = F.concat(_tagged(assign, 0, "assign"), _tagged(_found(text, ACCESS), 1, "access"), _tagged(_found(text, HEX), 2, "hex"))
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(known.alias("known"), _found(text, CANDIDATE).alias("entropy")).alias("secrets"))
    apart = lambda s: ~F.exists(F.col("secrets.known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    bits = lambda s: F.coalesce(*(F.when(F.regexp_like(s["value"], F.lit(x)), F.lit(least)) for x, least in CLASS_BITS), F.lit(OTHER_BITS))
    word = lambda s: F.regexp_like(s["value"], F.lit(LETTERS)) & (100 * F.regexp_count(s["value"], F.lit(VOWELS)) > VOWEL_PERCENT * F.length(s["value"]))
    random = F.filter("secrets.entropy", lambda s: apart(s) & ~F.regexp_like(s["value"], F.lit(ALLOWED)) & ~word(s) & (best_window_entropy(s["value"]) >= bits(s)))
    secrets = F.struct(F.col("secrets.known").alias("known"), _tagged(random, 3, "entropy").alias("entropy"))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), secrets.alias("secrets"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in each stored document."""
    found = find_secrets(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_text(F.col("secrets.known")), 256).alias("base_sha256"),
        _text(F.concat("secrets.known", "secrets.entropy")).alias("spans"),
    )
