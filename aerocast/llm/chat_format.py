"""Chat transcripts for training: keep each logged conversation once, in its longest form.

Chat services log a conversation anew after every turn, so that most logs are the
beginning of a longer one.  Each turn gets a hash of all turns up to it; a log
whose last hash is an inner hash of another log is dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerocast.sources.tables import read_table

#: Turn hashes are cut to this many bits, so that sums over billions of turns fit in 64.
HASH_BITS = 32
#: Independent sums that must all agree: 128 bits, so that no two conversations agree by chance.
SUMS = ["sum1", "sum2", "sum3", "sum4"]


def _turn_hash(seed: int) -> Column:
    """Hash of a turn's number, role and text; hash functions skip nulls, so each value says first whether it is one."""
    values = [c for name in ("role", "text") for c in (F.col(name).isNull(), F.col(name))]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "n", *values), 64 - HASH_BITS)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (``conversation, conv_id, n, role, text``) of the conversations that no longer one begins with.

    Turns follow ``turn``; ``n`` counts them from 1.  A repeated row counts once;
    two turns under one number are ordered by role, then text.  Null role and text
    are values like any other.  Each row without ``conv_id`` is a conversation by
    itself.  Of equal conversations the one with the smallest id stays, null first.
    ``conversation`` tells those without an id apart.  Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    alone = [F.when(F.col("conv_id").isNull(), F.col(c)).alias(c) for c in ("turn", "role", "text")]
    rows = rows.withColumn("conversation", F.struct("conv_id", *alone))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    numbered = rows.withColumn("n", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = (numbered.withColumns({name: F.sum(_turn_hash(seed)).over(so_far) for seed, name in enumerate(SUMS, 1)})
              .withColumn("last", F.lead("n").over(order).isNull()))
    inner = hashed.where("not last").select("n", *SUMS).distinct()
    whole = hashed.where("last").groupBy("n", *SUMS).agg(F.min("conversation").alias("conversation"))
    kept = whole.join(inner, ["n", *SUMS], "left_anti").select("conversation")
    return numbered.join(kept, "conversation", "left_semi").select("conversation", "conv_id", "n", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """One training text per conversation: each turn after its role's marker, closed by an end marker.

    A ``<|`` inside a turn is broken up, so that no turn can pass for a marker.  A null
    role is rendered as unknown, a null text as an empty one.
    """
    plain = lambda c, missing: F.replace(F.coalesce(c, F.lit(missing)), F.lit("<|"), F.lit("< |"))
    turn = F.concat(F.lit("<|"), plain(F.col("role"), "unknown"), F.lit("|>\n"), plain(F.col("text"), ""), F.lit("\n<|end|>\n"))
    return (turns.groupBy("conversation", "conv_id").agg(F.sort_array(F.collect_list(F.struct("n", turn.alias("turn")))).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("text")))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered text of every maximal conversation."""
    return render(maximal_conversations(read_table(spark, data_dir, "conversations")))
