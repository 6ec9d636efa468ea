"""From raw documents to token ids: filter, deduplicate, mask, mix and encode a corpus.

Each stage takes (spark, docs, folder with the tables) and returns a DataFrame; ``run`` writes what a
stage returns as Parquet and gives the next stage the table read back, so a lost executor repeats one
stage's tasks and nothing more. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm import jaccard, mixing, pieces, quality, secrets
from signalframe.storage import spool

#: Near duplicates here: word five-grams that overlap by 80 %.
DUPLICATE_WORDS, DUPLICATE_PERCENT = 5, 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.passed(docs, quality.fit(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; of rows equal in id and text, one."""
    groups = jaccard.near_duplicates(docs, DUPLICATE_PERCENT, DUPLICATE_WORDS)
    kept = docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # few ids name several rows, so only those rows are compared by their text
    shared = docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    return kept.join(shared, same, "left_anti").unionByName(kept.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secrets.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return pieces.encoded(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
