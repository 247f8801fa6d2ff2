"""URL filters: stated host and path rules, and token combinations mined from labels."""

from __future__ import annotations

import json
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import stage
from telemetra.sources.tables import table_path

# Stated rules: verdict, host (with all its subdomains), beginning of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Support is a share of the labelled addresses.
MIN_SUPPORT, MIN_CONFIDENCE = 0.003, 0.6
BAD = "label:bad"
TOKEN = r"[a-z]{2,}"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z as a-z, and path. Both are empty without ``://`` and for null."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def stated_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule, as a struct of rule and verdict, else null. Of equally
    long ones the blocking one wins."""
    found = F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda x: (len(x[1] + x[2]), x[0] == "block")):
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct parts of an address: host labels and words of path and query."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\A[^#?]*\?([^#]*)", 1)

    def tagged(kind: str, text: Column, pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0)), lambda x: F.concat(F.lit(f"{kind}:"), x))

    return F.array_distinct(F.concat(tagged("host", host, r"[^.]+"), tagged("path", path, TOKEN), tagged("query", query, TOKEN)))


def mine_rules(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> list[list[str]]:
    """Token combinations that mark bad addresses, from all rows of ``labelled`` (tokens
    array<string>, bad boolean).

    Spark's FP-growth finds the combinations that at least ``support`` of the addresses
    have together with a bad label; those stay whose addresses are bad in at least
    ``confidence`` of the cases. A combination that contains another one adds nothing and
    goes. The support bounds their number, whatever the size of the table.
    """
    known = labelled.where("tokens is not null and bad is not null")
    items = F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens"))
    known = stage(known.select(items.alias("items")), "addresses")
    if known.where(F.array_contains("items", BAD)).isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(known)
    found = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.array_sort("antecedent").alias("tokens")).collect()
    kept: list[list[str]] = []
    for tokens in sorted((r.tokens for r in found), key=lambda x: (len(x), x)):
        if not any(set(x) <= set(tokens) for x in kept):
            kept.append(tokens)
    return kept


def matches(tokens: Column, rules: list[list[str]]) -> Column:
    """Whether the tokens contain all of any rule's. An inverted index leads from each
    rule's first token to the rules, so an address meets only those it can match."""
    index: dict[str, list[list[str]]] = {}
    for rule in rules:
        index.setdefault(rule[0], []).append(rule)
    lookup = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    complete = lambda rule: F.size(F.array_except(rule, tokens)) == 0
    return F.exists(tokens, lambda x: F.coalesce(F.exists(F.try_element_at(lookup, x), complete), F.lit(False)))


def judge_urls(pages: DataFrame, mined: list[list[str]]) -> DataFrame:
    """``pages`` (url and any others) with ``judged``, a struct of host, path, rule and
    verdict. Where no stated rule fits, ``rule`` is null and the mined ones decide: an
    address that matches one is blocked, any other allowed, also a null one. Rows are
    independent, so repeated ones get equal verdicts."""
    host, path = split_url(F.col("url"))
    columns = [F.col(f"`{c}`") for c in pages.columns if c != "judged"]
    rows = pages.select(F.struct(*columns).alias("row"), F.struct(host.alias("host"), path.alias("path")).alias("at"))
    host, path = F.col("at.host"), F.col("at.path")
    rows = rows.select("row", "at", stated_rule(host, path).alias("stated"), url_tokens(F.col("row.url"), host, path).alias("tokens"))
    own = F.when(matches(F.col("tokens"), mined), "block").otherwise("allow")
    judged = F.struct(host.alias("host"), path.alias("path"), F.col("stated.rule").alias("rule"), F.coalesce("stated.verdict", own).alias("verdict"))
    return rows.select("row", judged.alias("judged")).select("row.*", "judged")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Tokens of addresses with the label of the document that they end in, as in
    ``/en/123.html``. Toxic and low-quality documents are bad."""
    host, path = split_url(F.col("url"))
    document = F.regexp_extract("path", r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("long")
    rows = pages.select("url", host.alias("host"), path.alias("path")).select(url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"), document.alias("doc_id"))
    bad = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return rows.join(bad, "doc_id").select("tokens", "bad")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of each stored page."""
    pages = spark.read.parquet(table_path(base, "pages")).select("page_id", "url")
    mined = mine_rules(labelled_urls(pages, spark.read.parquet(table_path(base, "labels"))))
    return judge_urls(pages, mined).select("page_id", "judged.*")
