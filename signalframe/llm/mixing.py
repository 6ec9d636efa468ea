"""Mix document sources to target weights.

Words are summed per source, each source gets a target number of words from its weight, and the ratio
of target to size is its repetition rate: a document is emitted floor(rate) times, plus once more when
a draw seeded by its id falls below the fraction. Everything is a DataFrame expression; the only
table ordered as a whole has one row per source.

Odd input: a null text has no words; null is a source of its own, ordered last; documents without an
id share one draw; repeated rows are mixed like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.words import WORD_CLASS

MOST_REPEATS = 3
SEEDS = range(32)
#: Parts into which the rows of each source are dealt when they meet its facts.
PARTS = 128
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_CLASS)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Size, target and repetition rate of each source of ``sizes`` (source, size).

    Weights run 1, 2, 3 and again over the sources in code-point order. The targets share out all
    words by weight, but none exceeds ``most`` times its source; what is over goes to the others by
    weight. That end state has one water level: sources ordered by the level at which they fill up
    are full as long as the level left for the rest still exceeds theirs.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0.0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
               .withColumn("cap", F.col("source_size") * F.lit(float(most)))
               .withColumn("fills_at", F.col("cap") / F.col("weight"))
               .withColumn("total", F.sum(F.col("source_size").cast("double")).over(everything))
               .withColumn("weights", F.sum("weight").over(everything)))
    level = (F.col("total") - before("cap")) / (F.col("weights") - before("weight"))
    sources = sources.withColumn("full", level >= F.col("fills_at"))
    left = lambda c, all_of: F.col(all_of) - F.coalesce(F.sum(F.when(F.col("full"), F.col(c))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", F.col("weight") * F.try_divide(left("cap", "total"), left("weight", "weights"))))
    return (sources.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)).alias("rate")))


def copies(seed: Column) -> Column:
    """floor(rate), and one more if the draw of this document falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    return (whole + (draw < F.col("rate") - whole).cast("long")).cast("long")


def with_seeds(sizes: DataFrame, rates: DataFrame, seeds: range = SEEDS) -> DataFrame:
    """``rates`` with the seed whose draws bring each source's words nearest to its target.

    A few very long documents can throw a single draw far off; all seeds are summed in one pass.
    """
    taken = F.array(*[F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(k))) - F.first("target")).alias("off"), F.lit(k).alias("seed")) for k in seeds])
    best = _joined(sizes, rates).groupBy("source").agg(F.array_min(taken)["seed"].alias("seed"))
    best = best.withColumnRenamed("source", "_source")
    return rates.join(best, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _joined(docs: DataFrame, per_source: DataFrame) -> DataFrame:
    """``docs`` with the facts of their source, null included; a large source is spread over many tasks."""
    facts = per_source.withColumnRenamed("source", "_source").withColumn("_facts_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_facts_part"))
    return dealt.join(facts, same, "left").drop("_source", "_part", "_facts_part")


def with_copies(docs: DataFrame, most: int = MOST_REPEATS, seeds: range = SEEDS) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and copies."""
    own = [c for c in docs.columns if c not in RESULTS]
    sized = docs.select(*own).withColumn("size", word_count("text"))
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    rates = with_seeds(sizes, source_rates(sizes, most), seeds)
    return _joined(sized, rates).withColumn("copies", copies(F.col("seed"))).select(*own, *RESULTS)


def mixed(docs: DataFrame, most: int = MOST_REPEATS, seeds: range = SEEDS) -> DataFrame:
    """The mix itself: every document as often as its source's rate says, columns unchanged."""
    plain = docs.select(*[F.col(c).alias(f"_{c}") if c in RESULTS else F.col(c) for c in docs.columns])
    repeated = with_copies(plain, most, seeds).where("copies > 0")
    return (repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"_{c}").alias(c) if c in RESULTS else F.col(c) for c in docs.columns]))
