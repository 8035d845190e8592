"""Mix document sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's share is reached by taking the documents whose
hash lies below a threshold, so mixing is a filter and nothing is sorted.  The
threshold comes from a histogram of words by source and hash bucket; only the bucket
that the budget ends in is split further.  The words that a threshold leaves over, less than the
document at its edge, go to smaller documents by a second threshold, and so on.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.llm.scratch import written
from cultiva.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Hash bits of one histogram level; two levels make a threshold.
BUCKET_BITS = 10
#: Thresholds for each source, each for what the one before left over.
ROUNDS = 4
MAX_BROADCAST_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words (runs without ASCII white space) of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def _hash_bucket(level: int) -> Column:
    """The document's bucket on histogram level 0 or 1."""
    return F.shiftrightunsigned(F.col("mix_hash"), 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: ``mix_source, source_size, target``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share the words of all.  No target
    exceeds ``most`` times its source; the excess is shared again by weight among the others.
    Windows run over one row per source.
    """
    listed = sizes.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # Sources that reach their limit first come first; the level is what a unit of
    # weight gets once those before are full, and is greatest at the first source that doesn't fill.
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    after = full.rowsBetween(0, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    return (
        listed.withColumns({"place": place, "weight": weight, "limit": F.col("source_size") * most})
        .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(whole))
        .select(
            "mix_source",
            "source_size",
            F.coalesce(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"),
        )
    )


def _threshold(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to ``plan`` the hash up to which documents fit into ``left``, and take their words off it.

    The first histogram covers all rows of a source, the second only the bucket in which the budget ends.
    """
    for level in (0, 1):
        bucket = _hash_bucket(level)
        if level:
            rows = rows.where(_hash_bucket(0) == F.col("bucket0"))
        words = rows.groupBy("mix_source", bucket.alias("b")).agg(F.sum("size").alias("words"))
        budget = plan.select(F.col("mix_source").alias("s"), "left")
        run = Window.partitionBy("mix_source").orderBy("b")
        fits = (
            words.join(budget, F.col("mix_source").eqNullSafe(F.col("s")))
            .withColumn("total", F.sum("words").over(run))
            .groupBy("mix_source")
            .agg(
                F.min(F.when(F.col("total") > F.col("left"), F.col("b"))).alias("edge"),
                F.max(F.when(F.col("total") <= F.col("left"), F.col("total"))).alias("used"),
            )
            .select(F.col("mix_source").alias("s"), "edge", "used")
        )
        plan = (
            plan.join(fits, F.col("mix_source").eqNullSafe(F.col("s")), "left")
            .withColumns({f"bucket{level}": F.coalesce("edge", F.lit((1 << BUCKET_BITS) if not level else 0)), "left": F.col("left") - F.coalesce("used", F.lit(0))})
            .drop("s", "edge", "used")
        )
        if not level:
            rows = rows.join(
                plan.select(F.col("mix_source").alias("s"), "bucket0"), F.col("mix_source").eqNullSafe(F.col("s"))
            ).drop("s")
    return plan


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """One row per source: its target, the copies that all its documents get, and the thresholds of one copy more."""
    spark = sizes.sparkSession
    plan = source_targets(sizes).withColumns(
        {
            "copies": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)),
            "steps": F.expr("cast(array() as array<struct<upto:bigint,largest:bigint>>)"),
        }
    )
    plan = written(plan.withColumn("left", F.floor(F.col("target") - F.col("copies") * F.col("source_size"))), "mix-plan")
    for _ in range(ROUNDS):
        budget = plan.select(F.col("mix_source").alias("s"), F.col("left").alias("room"), "steps")
        open_rows = (
            sizes.join(broadcast_if_small(budget, MAX_BROADCAST_SOURCES), F.col("mix_source").eqNullSafe(F.col("s")))
            .where((F.col("size") > 0) & (F.col("size") <= F.col("room")) & ~_taken())
            .select("mix_source", "size", "mix_hash")
        )
        step = F.struct(
            (F.col("bucket0") * (1 << BUCKET_BITS) + F.col("bucket1")).alias("upto"), F.col("room").alias("largest")
        )
        plan = written(
            _threshold(open_rows, plan.withColumn("room", F.col("left")))
            .withColumn("steps", F.concat("steps", F.array(step)))
            .select("mix_source", "source_size", "target", "copies", "steps", "left"),
            "mix-plan",
        )
    return plan


def _taken() -> Column:
    """Whether one of the source's thresholds takes the document once more."""
    place = F.shiftrightunsigned(F.col("mix_hash"), 64 - 2 * BUCKET_BITS)
    return F.exists("steps", lambda s: (place < s["upto"]) & (F.col("size") <= s["largest"]))


def _with_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        F.col("doc_id").alias("doc_id"),
        F.col("source").alias("mix_source"),
        word_count().alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("mix_hash"),
    )


def _decided(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    plan = broadcast_if_small(plan.withColumnRenamed("mix_source", "s"), MAX_BROADCAST_SOURCES)
    repeats = F.col("copies") + F.when((F.col("size") > 0) & _taken(), 1).otherwise(0)
    return sizes.join(plan, F.col("mix_source").eqNullSafe(F.col("s"))).withColumn("repeats", repeats.cast("int"))


def mix_decisions(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id, source, text``.  Returns one row per input row: ``doc_id, size`` (words; 0 for a null text),
    ``source_size, target`` (of its source) and ``taken`` (its words times the copies that are taken, at most three).
    A null source is a source of its own.  Rows with equal doc_id are taken or left together.
    The same rows and seed always give the same mix.
    """
    sizes = written(_with_sizes(docs, seed), "mix-sizes")
    return _decided(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated as often as the mix takes them.  Documents without words stay once."""
    sizes = written(_with_sizes(docs, seed), "mix-sizes")
    # The document's own columns stay together, so none is taken for one of the plan's.
    own = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"),
        F.col("source").alias("mix_source"),
        word_count().alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("mix_hash"),
    )
    rows = _decided(own, mixing_plan(sizes))
    repeats = F.when(F.col("size") == 0, 1).otherwise(F.col("repeats"))
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), repeats))).select("own.*")
