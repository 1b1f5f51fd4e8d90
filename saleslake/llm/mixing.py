"""Mix sources to target weights with weighted fair queueing.

Every document joins its source's queue at a pseudo-random place.  Its virtual finish time
is the number of source words up to and including it, divided by the source's target, so all
sources reach time 1 together, exactly when the mix has spent its budget.  A source whose
target exceeds its size is queued again, up to ``max_repeats`` times.

The cumulative word counts are two-level: sums per source and slice of the shuffled order
first, then a running sum within each slice.  A source with a third of all documents is
therefore spread over many tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import read

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Each source's shuffled order is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS, budget_share: float = 1.0) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per ``source`` and its ``source_size``.

    Weights repeat over the sources in code-point order, a null source last.  Targets share
    ``budget_share`` of all words by weight; a target stops at ``max_repeats`` times its
    source's size and the rest is shared again by weight.  That fixed point is reached
    directly: in order of cap per weight, a source is capped exactly if the share left per
    remaining weight covers its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", "place")
    whole = Window.partitionBy()
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(pattern, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(whole) * budget_share)
        .withColumn("capped_before", F.sum("cap").over(by_cap) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.sum("weight").over(by_cap)
                    + F.col("weight"))
        .withColumn("share", (F.col("budget") - F.col("capped_before")) / F.col("weight_left"))
    )
    open_share = F.min(F.when(F.col("cap_per_weight") > F.col("share"),
                              F.struct("cap_per_weight", "place", "share"))).over(whole)["share"]
    return ranked.withColumn("open_share", open_share).select(
        "source", "source_size",
        F.when(F.col("open_share").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("open_share") * F.col("weight"))).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, budget_share: float = 1.0, seed: int = 17) -> DataFrame:
    """Queue every document; one row per input row.

    Returns ``doc`` (the whole input row as a struct, so no column name can clash), ``size``
    in words, ``source_size``, ``target``, ``copies`` (0 to ``max_repeats``) and ``finish``,
    the virtual finish time of the first copy.  A copy is taken if the middle of the document
    lies before time 1, so each source misses its target by at most half a document.

    Null texts have size 0.  Null sources form one source.  Rows that are equal in id and
    text share their place in the queue and differ only in their running sum.  A source
    without any word has target 0, finish time null and no copies.  Empty input gives no row.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    queued = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        place.alias("place"), F.shiftright(place, 64 - SLICE_BITS).alias("slice"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("queue"))
    slices = queued.groupBy("queue", "slice").agg(
        F.first("source").alias("source"), F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        weights, max_repeats, budget_share
    ).withColumn("queue", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    earlier = Window.partitionBy("queue").orderBy("slice")
    starts = slices.select(
        "queue", "slice", (F.sum("slice_size").over(earlier) - F.col("slice_size")).alias("start")
    ).join(targets, "queue")

    within = (Window.partitionBy("queue", "slice").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = F.col("start") + F.sum("size").over(within)
    passes = F.floor((F.col("target") - F.col("reach") + F.col("size") / 2) / F.col("source_size")) + 1
    return (
        queued.join(starts, ["queue", "slice"])
        .withColumn("reach", reach)
        .select(
            "doc", "size", "source_size", "target",
            F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), passes)))
            .otherwise(0).cast("int").alias("copies"),
            F.when(F.col("target") > 0, F.col("reach") / F.col("target")).alias("finish"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as taken, all sources interleaved.

    Rows come in order of virtual finish time, sorted by range across the whole output, and
    end where the budget is spent.
    """
    queued = mix(docs, **options).where("copies > 0")
    lap = F.col("source_size") / F.col("target")
    return (queued.withColumn("lap", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("finish", F.col("finish") + F.col("lap") * lap)
            .orderBy("finish").select("doc.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "source")
    return mix(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
