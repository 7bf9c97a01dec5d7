"""Find benchmark passages in training documents.

Benchmark texts are cut into windows of 13 normalised words (a shorter item is one
window).  The hashes of the windows form a hash set that is broadcast to every task, and
each document's windows are looked up in it as the document is read.  A benchmark with
more windows than one set may hold takes several passes.  Hits are then verified
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

WINDOW = 13
#: Words are runs of ASCII letters and digits and of all other scripts' characters.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
#: A document is contaminated if at least one in this many of its words lies in benchmark windows.
ONE_IN = 20
#: Most hashes (under 100 bytes each) in the set of one pass.
MAX_SET = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``hash, size, passage, item_id`` of every benchmark window; items without words have none.

    Words are hashed in full lower case, so those that differ in ASCII case alone are
    always equal; the passage, in which only A-Z are lowered, decides.
    """
    words = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    cut = words.withColumn("size", F.least(F.lit(WINDOW), F.size("words")))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("start"))
    passage = F.slice("words", F.col("start") + 1, F.col("size"))
    return cut.select(F.xxhash64(F.transform(passage, _word_hash)).alias("hash"), "size", _passage(passage).alias("passage"), "item_id").distinct()


def _word_hash(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _passage(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def _windows(hashes: Column, sizes: list[int]) -> Column:
    """``start, size, hash`` of all windows of these sizes in a text, given its words' hashes."""
    window = lambda size: lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), F.xxhash64(F.slice(hashes, i + 1, size)).alias("hash"))
    none = F.array().cast("array<struct<start: int, size: int, hash: bigint>>")
    return F.concat(none, *[F.when(F.size(hashes) >= size, F.transform(F.sequence(F.lit(0), F.size(hashes) - size), window(size))).otherwise(none)
                            for size in sizes])


def _look_up(rows: DataFrame, known: DataFrame, sizes: list[int]) -> DataFrame:
    """``text_key, start, size, hash, passage`` of the windows of ``rows`` whose hashes are ``known``."""
    # transform(array(x), f)[0] computes x once for all uses within f
    seen = F.transform(F.array(_words(F.col("text"))), lambda words: F.transform(
        F.array(F.transform(words, _word_hash)), lambda hashes: F.struct(words.alias("words"), _windows(hashes, sizes).alias("windows")))[0])[0]
    cut = rows.select("text_key", seen.alias("seen")).select("text_key", "seen.words", F.explode("seen.windows").alias("window"))
    found = cut.select("text_key", "words", "window.*").join(F.broadcast(known), ["hash", "size"], "left_semi")
    return found.select("text_key", "start", "size", "hash", _passage(F.slice("words", F.col("start") + 1, F.col("size"))).alias("passage"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words in each row of ``docs``: ``doc_id, n_words, n_hit, n_items, items, contaminated, text_key``.

    A word is hit if it lies in any occurrence of a benchmark window.  ``items`` holds
    the ids, as sorted strings, of all items with such windows; an item without id
    hits words but is not listed.  Null and wordless texts are clean.  Repeated rows
    and null ids are returned as they are; other columns are ignored; if either table
    is empty, nothing is hit.  ``text_key`` identifies the text.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    windows = scratch.write(benchmark_windows(benchmark), "windows")
    known = windows.select("hash", "size").distinct()
    passes = max(1, -(-known.count() // MAX_SET))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    rows = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    hits = [scratch.write(_look_up(rows, known.where(F.pmod("hash", F.lit(passes)) == k), sizes), f"hits{k}") for k in range(passes)]
    verified = reduce(DataFrame.union, hits).distinct().join(windows, ["hash", "size", "passage"])
    covered = F.transform(F.collect_set(F.struct("start", "size")), lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1))
    found = verified.groupBy("text_key").agg(F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
                                             F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    counted = rows.select("doc_id", "text_key", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"),
        ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"), "text_key")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts are not contaminated, as they are."""
    bad = find_passages(docs, benchmark).where("contaminated").select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    return rows.join(bad, "text_key", "left_anti").select(*[F.col("row")[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
