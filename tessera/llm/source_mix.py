"""Mix sources to target weights by repeating or thinning out their documents.

The words of every source are summed, each source gets a target by weight, and target over size is
the rate at which its documents are repeated: each one is emitted floor(rate) times, and once more
with the fraction as probability. That last draw hashes the document's key with a seed, so runs
agree with each other and no state is kept.

Defined results: null texts have size 0 and follow their source's rate; null is a source of its own,
last in order; a source without words has target 0 and isn't taken; repeated rows share one draw;
an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import set_aside, small_side

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEEDS = 16
WORD = r"[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '{WORD}')").cast("long"), F.lit(0).cast("long"))


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """One row per source (source, source_size, target) from rows (source, size).

    Sources in order of their name take the weights in turn and share the total size by them. No
    target exceeds ``most_repeats`` times its source; what that cuts off goes to the others by
    weight. The windows run over one row per source, never over documents.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    whole = Window.partitionBy()
    capped_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    # With the k sources of the lowest caps per weight at their cap, the others take `level` per unit
    # of weight. The level rises as long as a cap binds and falls after, so its peak is the answer.
    level = (F.sum("source_size").over(whole) - F.sum("most").over(capped_first) + F.col("most")) / (
        F.sum("weight").over(whole) - F.sum("weight").over(capped_first) + F.col("weight")
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("level", level)
        .select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(whole)).alias("target"))
    )


def _extra_copy(key: str, seed: Column, fraction: Column) -> Column:
    """Whether a document gets one copy more: true with probability ``fraction``, fixed by key and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), seed), 11) / float(1 << 53) < fraction


def mix_plan(sized: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per source: source, source_size, target, rate and the seed of its draws.

    Few long documents can carry a draw far from the target. So the draws of SEEDS seeds are summed in
    one pass, and every source takes the seed that comes nearest. In a source of very few documents the
    chance of an extra copy therefore isn't exactly the fraction: a single document gets one if that brings
    the source nearer its target.
    """
    targets = source_targets(sized)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = small_side(targets.withColumn("rate", rate).withColumnRenamed("source", "target_source"))
    same = sized["source"].eqNullSafe(targets["target_source"])
    drawn = [
        F.sum(F.when(_extra_copy(key, F.lit(k), F.col("rate") % 1), F.col("size")).otherwise(0)).alias(f"drawn_{k}")
        for k in range(SEEDS)
    ]
    sums = sized.join(targets, same).groupBy("target_source", "source_size", "target", "rate").agg(*drawn)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"drawn_{k}") - wanted).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    return sums.select("target_source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))


def with_copies(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Append source_size, target and ``copies``, the number of times the mix takes each document."""
    plan = small_side(plan)
    copies = F.floor("rate") + _extra_copy(key, F.col("seed"), F.col("rate") % 1).cast("long")
    return (
        docs.join(plan, docs["source"].eqNullSafe(plan["target_source"]), "left")
        .withColumn("copies", copies)
        .drop("target_source", "rate", "seed")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken words."""
    sized = _sized(docs)
    taken = with_copies(sized, mix_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: every document as often as the mix takes it."""
    plan = mix_plan(_sized(docs))
    docs, restored = set_aside(docs, ("doc_id", "source"))
    copies = with_copies(docs, plan).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*restored)
