"""Prepare a text corpus for training: clean, deduplicate, decontaminate and mix ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.llm import decontamination, line_dedup, near_dedup, quality_rules, source_mix
from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out failed lines and rejected documents."""
    return quality_rules.keep_good_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier document; every document stays."""
    return line_dedup.remove_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document that it takes, and how many ``copies``.

    Columns that ``docs`` already has keep their values; the mix's own column of that name then starts with ``mix_``.
    """
    mixed = source_mix.mix_sources(docs).where("copies > 0")
    taken = {c.lower() for c in docs.columns}
    own = [F.col(c).alias(f"mix_{c}" if c in taken else c) for c in ("size", "source_size", "target", "copies")]
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns], *own)


STAGES = [
    ("quality rules", clean),
    ("line dedup", cut_repeated_lines),
    ("near dedup", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs, previous = read_table(spark, data_dir, "documents"), None
    for n, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, data_dir), f"stage{n}")
        if previous:
            scratch.drop(previous)
        previous = f"stage{n}"
    return docs
