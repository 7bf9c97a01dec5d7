"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of the training words.  What exceeds whole passes over
the source is filled with documents drawn by exponential keys: a document's key is
an exponential random number divided by its quality, and the smallest keys win.
Keys come from hashes, so reruns agree.  The cut in each source's keys is found from
sums per range of keys; only the one range that holds the cut is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

#: Source weights by code point order of the names, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def text_quality(text: Column) -> Column:
    """Share of a text that is not markup, from 0.05 to 1; fewer symbols mean better prose."""
    rest = F.length(F.translate(text, "#*$%&|<>{}[]\\", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(rest, F.length(text)), F.lit(1.0)))


def _with_draw(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its source, size in words, random key and the key's range."""
    text = F.coalesce(F.col("text"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("origin"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       (-F.log(uniform) / text_quality(text)).alias("key"))
    return rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))


def _targets(sums: DataFrame) -> DataFrame:
    """Target words per source; ``sums`` has the words per source and range of keys.

    Raising a common level until the targets use up all words leaves each source
    at level times weight, or at its cap; the level is the largest that any number
    of capped sources implies.
    """
    by_name = Window.orderBy(F.col("origin").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    sources = sums.groupBy("origin").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    cap = F.lit(MAX_EPOCHS) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "origin")
    all_ = Window.partitionBy()
    left = F.sum("source_size").over(all_) - F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce(left, F.sum("source_size").over(all_))
    level = total / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(all_))
            .select("origin", "source_size", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _joined(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``origin``, whose null is a value like any other."""
    right = right.withColumnRenamed("origin", "other")
    return left.join(right, F.col("origin").eqNullSafe(F.col("other")), how).drop("other")


def _cuts(draws: DataFrame) -> DataFrame:
    """Per source: target, whole passes, and the last range and key that the partial pass takes."""
    sums = draws.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    passes = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-12)
    sources = (_targets(sums).withColumn("passes", F.least(F.lit(MAX_EPOCHS), passes).cast("long"))
               .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")))
    before = F.sum("size").over(Window.partitionBy("origin").orderBy("range")) - F.col("size")
    cut = (_joined(sums.withColumn("before", before), sources.select("origin", "budget")).where("before <= budget")
           .groupBy("origin").agg(F.max(F.struct("range", "before", "budget")).alias("cut"))
           .select("origin", F.col("cut.range").alias("cut_range"), "cut.before", "cut.budget"))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("origin").orderBy("key"))
    last = (_joined(draws, cut).where("range = cut_range").withColumn("so_far", so_far)
            .where(F.col("so_far") - F.col("size") / 2 <= F.col("budget"))
            .groupBy("origin").agg(F.max("key").alias("cut_key")))
    return _joined(_joined(sources, cut.select("origin", "cut_range"), "left"), last, "left")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``size, source_size, target`` and the number of ``copies`` to take.

    Sources share all words by weight; a target stops at ``MAX_EPOCHS`` times its
    source, and the excess is shared anew.  Null sources form one source, last in
    order; null texts have no words and are taken like others, adding nothing.
    Rows equal in id and text are drawn together.  An empty table gives an empty
    result.
    """
    scratch = Scratch(docs.sparkSession, "source_mix")
    draws = _with_draw(docs)
    slim = scratch.write(draws.select("origin", "size", "key", "range"), "draws")
    cuts = scratch.write(_cuts(slim), "cuts")
    scratch.drop("draws")
    in_part = (F.col("range") < F.col("cut_range")) | ((F.col("range") == F.col("cut_range")) & (F.col("key") <= F.col("cut_key")))
    copies = F.col("passes") + F.coalesce(in_part, F.lit(False)).cast("long")
    return (_joined(draws, cuts)
            .select("row", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, repeats counted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
