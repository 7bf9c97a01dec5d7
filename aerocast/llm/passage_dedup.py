"""Remove passages that stand earlier in the corpus, to the byte.

A byte goes if some string of ``LENGTH`` bytes around it also starts earlier.
Sorting all such strings would multiply the corpus, so strings are first grouped by
an anchor: the 32 bytes with the smallest hash inside each string.  Neighbouring
strings mostly share their anchor and form a run; equal runs are settled as a whole.
Where one anchor stands in different surroundings, as at the edges of a copied
passage, the runs' bytes go through an index of suffix arrays: each batch of runs is
sorted, scanned against the arrays before it, and arrays of similar size are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.llm import text as tx
from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
#: Long texts are searched in stretches of so many bytes, so that a position fits in 24 bits.
STRETCH = 1 << 23
#: An anchor with more different surroundings is split: its strings are compared by hash, each by itself.
HOT_ANCHOR = 1000
#: Runs per index, so that one fits into a task's memory.
INDEX_RUNS = 20_000


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbouring values, from running minima within blocks."""
    n = len(values) - size + 1
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[:n], behind[size - 1:size - 1 + n])


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, first start within the row, and number of strings of each run."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = tx.prefix_sums(tx.byte_values()[data])
    at = np.arange(len(data) - ANCHOR + 1)
    grams = tx.span_hash(sums, at, at + ANCHOR)
    low = np.uint64(0xFFFFFF)
    anchor = (_smallest(grams & ~low | at.astype(np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    start = np.flatnonzero(new & whole)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    return grams[anchor[start]], tx.span_hash(sums, start, ends - 1 + LENGTH), row[start], start - offsets[row[start]], ends - start


def _all_runs(docs: DataFrame) -> DataFrame:
    names = ["anchor", "content", "number", "start", "size"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            numbers = batch.column("number").to_numpy()
            for piece in tx.pieces(batch.column("text")):
                for low in range(0, max(1, len(piece.data)), STRETCH):
                    data = piece.data[low:low + STRETCH + LENGTH - 1]
                    offsets = piece.offsets if piece.rows > 1 else np.array([0, len(data)])
                    anchor, content, row, start, size = runs(data, offsets)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(numbers[piece.first + row]),
                        pa.array(start + low), pa.array(size.astype(np.int32))], names)

    return docs.select("number", "text").mapInArrow(batches, "anchor long, content long, number long, start long, size int")


def _open_runs(docs: DataFrame, open_: DataFrame) -> DataFrame:
    """``key, number, start, body`` of the open runs; those of hot anchors as single strings without ``body``."""
    spans = open_.groupBy("number").agg(F.collect_list(F.struct("anchor", "start", "size", "hot")).alias("runs"))
    names = ["key", "number", "start", "body"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in tx.pieces(batch.column("text")):
                own = batch.column("runs").slice(piece.first, piece.rows)
                row = np.repeat(np.arange(piece.rows), np.diff(own.offsets.to_numpy()))
                number = batch.column("number").to_numpy()[piece.first + row]
                anchor, start, size, hot = (own.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
                begin = start + piece.offsets[row]
                body = [piece.data[b:b + n - 1 + LENGTH].tobytes() for b, n in zip(begin[~hot], size[~hot])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[~hot]), pa.array(number[~hot]), pa.array(start[~hot]), pa.array(body, pa.binary())], names)
                if hot.any():
                    run, step = _each(size[hot])
                    at = begin[hot][run] + step
                    key = tx.span_hash(tx.prefix_sums(tx.byte_values()[piece.data]), at, at + LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(number[hot][run]), pa.array(start[hot][run] + step),
                                                      pa.nulls(len(key), pa.binary())], names)

    return (docs.select("number", "text").join(spans, "number").select("number", "text", "runs")
            .mapInArrow(batches, "key long, number long, start long, body binary"))


def _each(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run and place within the run of each string, for runs of ``size`` strings."""
    run = np.repeat(np.arange(len(size)), size)
    return run, np.arange(len(run)) - (np.cumsum(size) - size)[run]


class SuffixIndex:
    """Suffix arrays of all strings so far, each at least twice as long as the next.

    Suffixes are cut to ``LENGTH`` bytes, and each array holds its own in order.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Whether each string was there before, in an earlier batch or further up in this one."""
        order = np.argsort(strings, kind="stable")
        array = strings[order]
        known = np.zeros(len(array), bool)
        known[1:] = array[1:] == array[:-1]
        for level in self.levels:
            known |= level[np.minimum(np.searchsorted(level, array), len(level) - 1)] == array
        if not known.all():
            self.levels.append(array[~known])
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) > len(self.levels[-2]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))
        out = np.empty(len(array), bool)
        out[order] = known
        return out


def _index_scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``number, start, length`` of the stretches that stand in an earlier run; runs come in corpus order."""
    index = SuffixIndex()
    for batch in rows:
        if len(batch) == 0:
            continue
        body = batch.column("body").cast(pa.large_binary())
        offsets = np.frombuffer(body.buffers()[1], np.int64)[body.offset:body.offset + len(body) + 1]
        run, step = _each(np.diff(offsets) - LENGTH + 1)
        data = body.buffers()[2]
        suffixes = np.ndarray((len(data) - LENGTH + 1,), f"S{LENGTH}", data, strides=(1,))
        known = index.add(suffixes[offsets[run] + step])
        begins = np.flatnonzero(known & ~np.append(False, known[:-1] & (run[1:] == run[:-1])))
        ends = np.flatnonzero(known & ~np.append(known[1:] & (run[1:] == run[:-1]), False))
        number, start = (batch.column(c).to_numpy()[run[begins]] for c in ("number", "start"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(start + step[begins]), pa.array(ends - begins + LENGTH)], ["number", "start", "length"])


def _numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with a distinct ``number`` in the order of ids, null last; unique ids serve as they are."""
    ids = docs.select("doc_id")
    unique = ids.where("doc_id is null").isEmpty() and ids.groupBy("doc_id").count().where("count > 1").isEmpty()
    if unique:
        return docs.select(F.col("doc_id").cast("long").alias("number"), "doc_id", "text")
    ordered = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return scratch.write(ordered.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text"), "numbered")


def _covered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``number, start, length`` of stretches that stand earlier; hot keys are summed up before each shuffle.

    Sums are written before they are joined: Spark splits a skewed join only if both sides come straight from a shuffle.
    """
    repeated = scratch.write(_all_runs(docs).groupBy("anchor").count().where("count > 1").select("anchor"), "repeated")
    found = scratch.write(_all_runs(docs).join(repeated, "anchor", "left_semi"), "runs")
    run = F.struct("number", "start", "size")
    variants = scratch.write(found.groupBy("anchor", "content").agg(F.min(run).alias("first"), F.max(run).alias("last")), "variants")
    mixed = variants.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > HOT_ANCHOR).alias("hot"))
    mixed = scratch.write(mixed, "mixed")
    open_ = scratch.write(_open_runs(docs, variants.join(mixed, "anchor").select("anchor", "hot", "first.*")), "open")

    copies = (found.join(variants.where("first != last").select("anchor", "content", "first"), ["anchor", "content"])
              .where(run > F.col("first")).select("number", "start", (F.col("size") - 1 + LENGTH).cast("long").alias("length")))
    whole = open_.where("body is not null")
    indexed = (whole.repartition(whole.count() // INDEX_RUNS + 1, "key").sortWithinPartitions("number", "start")
               .select("number", "start", "body").mapInArrow(_index_scan, "number long, start long, length long"))
    place = F.struct("number", "start")
    single = open_.where("body is null").select("key", "number", "start")
    first = single.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    first = scratch.write(first.select("key", "first"), "first")
    split = (single.join(first, "key").where(place > F.col("first"))
             .select("number", "start", F.lit(LENGTH).cast("long").alias("length")))
    return copies.union(indexed).union(split)


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of each row; ``kept`` holds the remaining bytes.

    Texts are UTF-8 bytes, null is empty, and no passage crosses texts.  Passages are
    judged on the texts as given.  Earlier means: in a row with a smaller id (null
    last; then by text; of equal rows one is first), or further up in the same row.
    Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "passage_dedup")
    docs = _numbered(docs, scratch)
    spans = _covered(docs, scratch).groupBy("number").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))
    spans = scratch.write(spans, "spans")
    scratch.drop("repeated", "runs", "variants", "mixed", "open", "first")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, starts, lengths in zip(batch.column("text"), batch.column("starts"), batch.column("lengths")):
                data = (text.as_py() or "").encode()
                removed, spans, left = 0, 0, data
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    delta = np.zeros(len(data) + 2, np.int32)
                    np.add.at(delta, begin + 1, 1)
                    np.add.at(delta, begin + 1 + lengths.values.to_numpy(), -1)
                    gone = np.cumsum(delta)[:-1] > 0  # one entry ahead of the text
                    removed, spans = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())
                    left = np.frombuffer(data, np.uint8)[~gone[1:]].tobytes()
                out.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(spans, "number", "left").select("doc_id", "text", "starts", "lengths").mapInArrow(
        batches, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, as sizes and a digest."""
    return remove_passages(read_table(spark, data_dir, "documents")).drop("kept")
