"""Mix document sources to target weights by repeating documents.

A source's words are summed, its target is a weighted share of a word budget,
and target over words is its repetition rate.  Every document is taken
``floor(rate)`` times, and once more with the rate's fraction as probability,
by a coin that a hash of the document throws; so reruns agree and no document
waits for another.

Coins alone would leave a source of few, long documents far off its target.  The
value below which a coin wins is therefore not the fraction itself but the one
next to it at which the source's words come nearest to the target.  It is read
from the words per coin value, which are summed together with the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.small_tables import broadcast_if_small
from tagstream.plans.common import written

WORD = r"[^\x20\x09-\x0D]+"
#: Sources whose targets may be broadcast (about 100 bytes each).
BROADCAST_SOURCES = 100_000
#: Bits of a coin; a source's limit is found among at most 2**16 values.
COIN_BITS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The sources in code point order, null last, take the ``weights`` in turn.
    They share ``share`` times all words by weight; a target stops at ``most``
    times its source's words, and what it leaves goes to the others by weight.
    Sorted by the share at which they stop, the stopped sources come first, so
    running sums tell each source's share without another pass.  The windows
    hold one row per source, never documents.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    stops = Window.orderBy("stop", F.asc_nulls_last("source"))
    before = stops.rowsBetween(Window.unboundedPreceding, -1)
    left = lambda c: F.sum(c).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
            .withColumn("stop", F.col("cap") / F.col("weight"))
            .withColumn("level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / left("weight"))
            .withColumn("level", F.max(F.when(F.col("stop") > F.col("level"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")))
            .select("source", "source_size", "target"))


def winning_coins(words: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, limit): every document is taken ``whole``
    times, and once more if its coin is below ``limit``.

    ``words`` holds the words per (source, coin).  The last copies of a source can
    only miss its target by half the words of one coin value.
    """
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    lacking = (targets.withColumn("whole", F.floor(rate))
               .withColumn("lacking", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("coin"))
    # None wins, or all up to one of the coins that occur.
    limits = (words.select("source", (F.col("coin") + 1).alias("limit"), upto.alias("won"))
              .join(lacking, F.col("source").eqNullSafe(F.col("of"))))
    miss = F.struct(F.abs(F.col("won") - F.col("lacking")).alias("miss"), "limit")
    none = F.struct(F.abs("lacking").alias("miss"), F.lit(0).alias("limit"))
    best = limits.groupBy("source", "source_size", "target", "whole", "lacking").agg(F.min(miss).alias("best"))
    return best.select("source", "source_size", "target", "whole", F.least("best", none)["limit"].alias("limit"))


def repetitions(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0, seed: int = 0, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns (document, size, source_size, target, copies): ``document`` is the
    whole input row as a struct, so its columns may have any names; ``size``
    its number of words (null text: 0).  Documents without a source form one
    source.  A source without words has target 0 and no copies.  Equal rows
    throw equal coins.  An empty table gives an empty one.
    """
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 64 - COIN_BITS).cast("int")
    sized = docs.select(F.struct("*").alias("document"), F.col(source_column).alias("source"),
                        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"), coin.alias("coin"))
    words = written(spark, sized.groupBy("source", "coin").agg(F.sum("size").alias("words")), "source-words")
    sizes = words.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = written(spark, winning_coins(words, source_targets(sizes, weights, share, most)), "source-targets")
    targets = broadcast_if_small(targets.withColumnRenamed("source", "of"), BROADCAST_SOURCES)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("document", "size", "source_size", "target",
                    (F.col("whole") + (F.col("coin") < F.col("limit")).cast("long")).alias("copies")))


def mix(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`repetitions` takes it,
    with the columns of ``docs``."""
    taken = repetitions(spark, docs, **options).where("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
                        ).select("document.*")
