"""How far the vocabularies of text sources lie apart, and which terms set a source off.

Terms are counted without building them: every term start in an Arrow buffer becomes a
pointer, and a multikey quicksort orders the pointers by the text behind them.  It
looks at eight bytes at a time and goes on only within runs that are equal so far.
Equal runs of the result give a term's occurrences and documents in each source.  Spark
adds up the runs of all buffers.

Shares are whole billionths, so all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerocast.llm.scratch import Scratch
from aerocast.llm.text import Piece, pieces
from aerocast.sources.tables import read_table

#: A language keeps the terms that stand in at least this many of its documents.
MIN_DOCS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to each count, so that a term that a source lacks gets a small share too.
PRIOR = 5
UNIT = 1_000_000_000
PIECE_BYTES = 1 << 24
#: Ties after this many bytes are settled on the whole rest of the terms.
DEEP = 64
#: Terms and sources that one task compares at a time.
SLICE_TERMS, BLOCK_SOURCES = 1 << 12, 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.zeros(256, bool)
IN_TERM[97:123] = IN_TERM[128:] = True


# ------------------------------------------------------------ counting

def term_pointers(piece: Piece, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters and non-ASCII characters, and its row; none crosses a text's end."""
    inside = np.append(IN_TERM[lower], False)
    edge = np.zeros(len(inside), bool)
    edge[piece.offsets] = True
    before = np.append(False, inside[:-1])
    starts, ends = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(piece.offsets, starts, "right") - 1


def sorted_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of the bytes behind them, and where each run of equal terms begins."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
    order, begins = np.arange(len(starts)), np.zeros(len(starts), bool)
    begins[:1] = True
    open_, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)  # places still tied, and their runs
    for depth in range(0, DEEP, 8):
        if not len(open_):
            return order, np.flatnonzero(begins)
        at = order[open_]
        left = np.clip(ends[at] - starts[at] - depth, 0, 8)
        key = words[np.minimum(starts[at] + depth, len(data))].astype(np.uint64)
        drop = ((8 - left) * 8).astype(np.uint64)
        key = np.where(left > 0, key >> drop % np.uint64(64) << drop % np.uint64(64), np.uint64(0))
        turn = np.argsort(key) if depth == 0 else np.lexsort((key, run))
        order[open_], key, run, left = at[turn], key[turn], run[turn], left[turn]
        new = np.append(True, (key[1:] != key[:-1]) | (run[1:] != run[:-1]))
        begins[open_[new]] = True
        run = np.cumsum(new)
        tied = (np.bincount(run)[run] > 1) & (left == 8)
        open_, run = open_[tied], run[tied]
    for group in np.split(open_, np.flatnonzero(np.diff(run)) + 1) if len(open_) else []:
        rest = [data[starts[i] + DEEP:ends[i]].tobytes() for i in order[group]]
        turn = sorted(range(len(rest)), key=rest.__getitem__)
        order[group] = order[group][turn]
        begins[group[1:]] = [rest[a] != rest[b] for a, b in zip(turn[1:], turn)]
    return order, np.flatnonzero(begins)


def counted(piece: Piece, group: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Term, group, occurrences and documents of each term and group of rows in a piece."""
    lower = LOWER[piece.data]
    starts, ends, row = term_pointers(piece, lower)
    if not len(starts):
        return [], row, row, row
    order, begins = sorted_runs(lower, starts, ends)
    run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
    # order each run by row; a row's group is fixed, so rows are numbered by group first
    by_group = np.argsort(group, kind="stable")
    rank = np.empty_like(by_group)
    rank[by_group] = np.arange(len(group))
    key = np.sort(run * len(group) + rank[row[order]])
    run, row = key // len(group), by_group[key % len(group)]
    new_doc = np.append(True, key[1:] != key[:-1])
    first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (group[row[1:]] != group[row[:-1]])))
    n = np.diff(np.append(first, len(key)))
    at = order[begins]
    terms = [lower[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
    return [terms[r] for r in run[first].tolist()], group[row[first]], n, np.add.reduceat(new_doc.astype(np.int64), first)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of every term: occurrences and documents in each source."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in pieces(batch.column("text"), PIECE_BYTES):
                names = pc.dictionary_encode(batch.column("name").slice(piece.first, piece.rows))
                terms, group, n, docs = counted(piece, names.indices.to_numpy().astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(group, pa.int64())), pa.array(terms, pa.string()), pa.array(n, pa.int64()),
                     pa.array(docs, pa.int64())], ["name", "term", "n", "docs"])

    # One string per language and source; the length tells where the language ends.
    name = F.concat(F.length("lang").cast("string"), F.lit(":"), "lang", "source")
    found = docs.select(name.alias("name"), "text").mapInArrow(batches, "name string, term string, n long, docs long")
    size = F.substring_index("name", ":", 1).cast("int")
    rest = F.length(F.substring_index("name", ":", 1)) + 2
    split = found.groupBy("name", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return split.select(F.substring("name", rest, size).alias("lang"), F.substring("name", rest + size, F.length("name")).alias("source"),
                        "term", "n", "docs")


# ------------------------------------------------------------ comparing

def share(count: Column, total: Column, kept: Column) -> Column:
    """The share of a term in billionths, rounded down, plus one.  Decimals hold counts of any size."""
    whole = "decimal(20,0)"
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + PRIOR).cast(whole), (total + PRIOR * kept).cast(whole)) + 1


def _distances(key: tuple[pa.Scalar, ...], rows: pa.Table, block_size: int) -> pa.Table:
    """Sums of absolute differences between the sources of two blocks, over the terms of one slice.

    Rows without a term say what share a source gives to terms that it lacks.  For terms
    that no row names, all sources have that share, so they are left out here.
    """
    lang, _, left, right = key
    lacks = rows.filter(pc.is_null(rows["term"]))
    numbers = lacks["number"].to_numpy()
    order = np.argsort(numbers)
    numbers, base = numbers[order], lacks["p"].to_numpy()[order]
    named = rows.filter(pc.is_valid(rows["term"]))
    terms = pc.dictionary_encode(named["term"].combine_chunks()).indices.to_numpy()
    p = np.tile(base[:, None], (1, terms.max() + 1 if len(terms) else 0))
    p[np.searchsorted(numbers, named["number"].to_numpy()), terms] = named["p"].to_numpy()
    block = numbers // block_size
    ours, theirs = np.flatnonzero(block == left.as_py()), np.flatnonzero(block == right.as_py())
    value = [np.abs(p[theirs] - p[i]).sum(axis=1) - p.shape[1] * np.abs(base[theirs] - base[i]) for i in ours]
    a, b = np.repeat(numbers[ours], len(theirs)), np.tile(numbers[theirs], len(ours))
    return pa.table({"lang": pa.array([lang.as_py()] * len(a), pa.string()), "a": a, "b": b,
                     "value": np.concatenate(value) if value else np.zeros(0, np.int64)})


def source_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value``: for each ordered pair of a language's sources, the sum of their shares' differences.

    ``shares`` has the terms that a source holds; ``sources`` numbers the sources of each
    language and gives the share of the terms that they lack.  Terms are dealt in slices and
    sources in blocks, so a task holds a bounded matrix.
    """
    slices = F.floor(F.col("kept") / SLICE_TERMS).cast("long") + 1
    held = shares.select("lang", "number", "kept", "blocks", "term", "p", F.pmod(F.xxhash64("term"), slices).alias("slice"))
    lacks = sources.select("lang", "number", "kept", "blocks", F.lit(None).cast("string").alias("term"), F.col("lacks").alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    own = F.floor(F.col("number") / BLOCK_SOURCES).cast("long")
    size = BLOCK_SOURCES
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # each block meets itself and all others, once in either order
    meets = F.array_distinct(F.concat(F.transform(every, lambda o: F.struct(own.alias("l"), o.alias("r"))),
                                      F.transform(every, lambda o: F.struct(o.alias("l"), own.alias("r")))))
    rows = held.unionByName(lacks).withColumn("meet", F.explode(meets))
    found = (rows.select("lang", "slice", F.col("meet.l").alias("l"), F.col("meet.r").alias("r"), "number", "term", "p")
             .groupBy("lang", "slice", "l", "r").applyInArrow(lambda key, table: _distances(key, table, size), "lang string, a long, b long, value long")
             .where("a != b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    side = lambda n, *names: sources.select("lang", F.col("number").alias(n), *[F.col(c).alias(f"{n}_{c}") for c in names])
    full = found.join(side("a", "source", "lacks", "kept"), ["lang", "a"]).join(side("b", "source", "lacks"), ["lang", "b"])
    return full.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"),
                       (F.col("value") + F.col("a_kept") * F.abs(F.col("a_lacks") - F.col("b_lacks"))).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others and from the whole.

    A source gives each kept term ``p`` billionths of its words.  Part ``pair`` has a row
    for each other source of the language, with the sum of ``|p - q|`` over all kept terms.
    Part ``term`` has the ``top`` terms that the source uses more than the language does,
    with the difference.  Ranks fall with the value; ties go by the item's bytes.

    Null texts, languages and sources count as empty.  Each row is a document, repeated or
    not.  Sources without terms still take part; a language's only source has no pairs; an
    empty table gives an empty result.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "source_divergence")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs)
    kept = counts.withColumn("in_lang", F.sum("docs").over(Window.partitionBy("lang", "term"))).where(F.col("in_lang") >= min_docs)
    kept = scratch.write(kept.select("lang", "source", "term", "n"), "kept")

    terms = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    ordered = Window.partitionBy("lang").orderBy("source")
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .na.fill(0, ["total", "kept", "lang_total"])
               .withColumn("number", F.row_number().over(ordered).cast("long") - 1)
               .withColumn("blocks", F.floor(F.max("number").over(Window.partitionBy("lang")) / BLOCK_SOURCES).cast("long") + 1)
               .withColumn("lacks", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)))
    sources = scratch.write(sources, "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))

    above = (shares.join(terms, ["lang", "term"])
             .withColumn("value", F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))).where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"]
    pairs = source_pairs(shares, sources).withColumn("rank", rank).select(columns)
    columns[2] = F.lit("term").alias("part")
    return pairs.union(above.withColumnRenamed("term", "item").withColumn("rank", rank).where(F.col("rank") <= top).select(columns))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of every source of ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
