"""Mix sources to target weights, cutting each at its exact budget of words.

Every document gets a hash-random key. A source is taken in the order of its
keys, whole passes first, then up to the word at which its budget ends, so a
rerun takes the same words. The running count of words is found in two
steps: sums over ranges of keys, then within each range. Keys are random, so
ranges of one source hold about equally many documents, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logslice.llm.components import settled, small

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a range of keys, about; one task sorts a few such ranges.
RANGE_ROWS = 4_000
#: A source is repeated at most this many times.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources ranked from 0."""
    return (rank % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=rotating_weight, most_passes: int = MOST_PASSES) -> DataFrame:
    """The budget of each source: ``(source, source_size, n_docs, target)``.

    ``sizes`` has a row for each document (``source``, ``size``). The budgets
    share the total of all sizes by weight. ``weight`` turns a source's rank
    in the order of code points (null last) into its weight. A budget stops at
    ``most_passes`` times its source, and the others share what is left by
    weight. The windows run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = sources.withColumn("weight", weight(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1))
    limit = F.col("source_size") * F.lit(most_passes)
    # In this order the sources that reach their limit come first.
    tightest = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    level = level.withColumn("free", F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
    level = level.withColumn("level", F.max("free").over(everything))
    target = F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double")))
    return level.select("source", "source_size", "n_docs", target.alias("target"))


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weight=rotating_weight, most_passes: int = MOST_PASSES) -> DataFrame:
    """How much of every row the mix takes, as ``(key, text_hash, size, source, source_size, target, taken)``.

    ``size`` is the number of words, ``taken`` the words that the mix takes,
    repeats counted: a multiple of ``size`` for all but one document of a
    source. A null text has no words; a null source is a source of its own.
    """
    text_hash = F.xxhash64(text)
    sizes = settled(docs.select(
        F.col(key).alias("key"), text_hash.alias("text_hash"), word_count(F.col(text)).alias("size"),
        F.col(source).cast("string").alias("source"), F.xxhash64(F.lit(11), F.col(key), text_hash).alias("order"),
    ))
    targets = settled(source_targets(sizes, weight, most_passes))
    placed = sizes.join(small(targets), sizes["source"].eqNullSafe(targets["source"]))
    placed = placed.drop(targets["source"])
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    placed = placed.withColumn("range", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * ranges).cast("long"))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    placed = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    within = Window.partitionBy("source", "range").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - passes * F.col("source_size") - before
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("key", "text_hash", "size", "source", "source_size", "target", taken.alias("taken"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weight=rotating_weight, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as often as the mix takes them.

    The document at which a source's budget ends is cut after its last taken
    word. A text without words is not taken, as it adds nothing to a budget.
    """
    plan = plan_mix(docs, key, text, source, weight, most_passes)
    plan = plan.where("taken > 0").dropDuplicates(["key", "text_hash", "source", "taken"])
    plan = plan.select(F.struct("key", "text_hash", "source").alias("_row"), F.struct("size", "taken").alias("_mix"))
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(source).cast("string").alias("source"))
    taken = docs.join(plan, row.eqNullSafe(F.col("_row")))
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_mix.taken") / F.col("_mix.size")))
    taken = taken.select(*(F.col(f"`{c}`") for c in docs.columns), "_mix", F.explode(copies).alias("_copy"))
    words = F.col("_mix.taken") - (F.col("_copy") - 1) * F.col("_mix.size")
    head = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    cut = F.when(words >= F.col("_mix.size"), F.col(text)).otherwise(F.regexp_substr(text, head))
    return taken.withColumn(text, cut).select(*docs.columns)
