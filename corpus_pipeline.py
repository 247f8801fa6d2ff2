"""From stored documents to training tokens, in five written stages.

Toxic documents go first, then lines that many documents share, then near copies. What
is left is mixed to the sources' weights and encoded. Each stage reads what the one
before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import byte_pairs, mixing, near_duplicates, repeated_lines, toxicity
from telemetra.session import scratch, stage
from telemetra.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar learned from all labels doesn't find toxic."""
    grammar = toxicity.learn_grammar(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.score_toxicity(docs, grammar).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that at least three of them share."""
    cleaned = repeated_lines.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its shingles."""
    return near_duplicates.keep_representatives(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's budget takes it."""
    return mixing.repeat_taken(mixing.mix_sources(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    return byte_pairs.encode_documents(docs, byte_pairs.BytePairs.load(byte_pairs.default_vocabulary()), check=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents stored below ``sf_dir``. What each stage writes
    stays below ``spark.checkpoint.dir``; what its operator wrote on the way is removed."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        with scratch(spark):
            docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
