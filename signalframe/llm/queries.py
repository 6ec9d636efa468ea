"""Whole-table queries of the corpus operators: each takes (spark, folder with the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm import jaccard, mixing, phraseindex, pieces, quality, repeats, secrets, tokenfiles, topk, warc
from signalframe.storage import spool


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, number and checksum of the ids of every document, read back from the files."""
    files = tokenfiles.write_tokens(_table(spark, tables, "documents"), tokenfiles.read_model())
    return tokenfiles.read_tokens(files)


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return repeats.without_repeats(_table(spark, tables, "documents")).drop("kept")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC bundles and list the records read back from them."""
    index = warc.write_bundles(_table(spark, tables, "pages"))
    return warc.read_bundles(index.select("path").distinct(),
                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return (mixing.with_copies(_table(spark, tables, "documents").select("doc_id", "text", "source"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return quality.scored(docs, quality.fit(docs, _table(spark, tables, "labels"))).drop("text")


def found_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every credential in every document, with counts and a digest of those of the base rules."""
    found = secrets.scan(_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in secrets.BASE_RULES]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in secrets.BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document: texts whose three-word shingles overlap by 90 % are linked."""
    return jaccard.near_duplicates(_table(spark, tables, "documents").select("doc_id", "text"))


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check them."""
    return pieces.encoded(_table(spark, tables, "documents").select("doc_id", "text"), pieces.read_model())


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return topk.top_products(_table(spark, tables, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that a ten-word phrase of a benchmark item covers, and a digest of those items."""
    index = phraseindex.build_index(_table(spark, tables, "documents"))
    matches = spool(phraseindex.find_phrases(index, _table(spark, tables, "benchmark")), "phrase-matches")
    return phraseindex.contaminated(index, matches).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
