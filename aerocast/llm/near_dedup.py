"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles: term frequency times a
damped inverse document frequency.  Improved consistent weighted sampling draws
shingles such that two documents draw the same one with a probability equal to
their weighted Jaccard similarity.  Bands of draws put similar documents into
common buckets, and candidates from the buckets are verified on their full sets.

Each shingle belongs to one of ``BINS`` bins per permutation and is only drawn
against others of its bin, so a text costs a few draws per shingle, not one per
sample; an empty bin borrows another's draw.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerocast.llm import text as tx
from aerocast.llm.components import components
from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Samples: PERMUTATIONS times BINS; each band joins ROWS of them.
PERMUTATIONS, BINS, ROWS = 4, 64, 8
BANDS = PERMUTATIONS * BINS // ROWS
#: Frequencies are counted in this many cells, shared by shingles whose hashes agree.
CELLS = 1 << 20
#: Weight of a shingle that all documents hold, relative to one that a single document holds.
LEAST_WEIGHT = 0.85
#: Bits kept of each sample.  Different samples agree in all of them once in 2**PLANES.
PLANES = 4
#: Candidates go on to verification unless fewer of their samples agree than at the threshold,
#: by more than this many standard deviations.
DEVIATIONS = 3.7


class Shingles(NamedTuple):
    row: np.ndarray  # of the piece, ascending
    key: np.ndarray  # 32-bit hash, ascending and distinct within a row
    count: np.ndarray


def shingles(piece: tx.Piece) -> Shingles:
    """Distinct shingles of each text; a text of fewer than five words is one shingle."""
    words = tx.words(piece)
    hashes = tx.span_hash(tx.prefix_sums(tx.byte_values(lower=True)[piece.data]), words.starts, words.ends)
    joined = tx.shingle_hash(hashes, SHINGLE_WORDS)
    whole = words.row[:len(joined)] == words.row[SHINGLE_WORDS - 1:][:len(joined)]
    n_words = np.diff(words.first)
    keys, rows = [joined[whole]], [words.row[:len(joined)][whole]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == size)
        keys.append(tx.shingle_hash(hashes, size)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
        rows.append(short)
    packed = np.concatenate(rows).astype(np.uint64) << np.uint64(32) | np.concatenate(keys) >> np.uint64(32)
    packed, count = np.unique(packed, return_counts=True)
    return Shingles((packed >> np.uint64(32)).astype(np.int64), packed.astype(np.uint32), count)


def _cells(key: np.ndarray) -> np.ndarray:
    return key & np.uint32(CELLS - 1)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each cell of shingles, from their document frequency over all of ``docs``.

    Shingles that share a cell add up; the average load of a cell is taken off.
    The result has ``CELLS`` entries whatever the size of the corpus.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(CELLS, np.int64), 0
        for batch in rows:
            texts += len(batch)
            for piece in tx.pieces(batch.column("text")):
                total += np.bincount(_cells(shingles(piece).key), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(total[used], texts))], ["cell", "n"])

    found = docs.select("text").mapInArrow(batches, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS + 1)  # the last entry, cell -1, counts documents
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    frequency, documents = counts[:-1], max(2.0, counts[-1])
    frequency = np.clip(frequency - frequency.mean(), 1, documents)
    return (1 - (1 - LEAST_WEIGHT) * np.log(frequency) / np.log(documents)).astype(np.float32)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -23)


def samples(found: Shingles, weights: np.ndarray, rows: int) -> np.ndarray:
    """Drawn shingle and level (as one hash) of each row, permutation and bin; 0 for rows without words."""
    out = np.zeros((rows, PERMUTATIONS * BINS), np.uint64)
    log_weight = np.log(found.count * weights[_cells(found.key)]).astype(np.float32)
    for p in range(PERMUTATIONS):
        a = tx.mix(found.key.astype(np.uint64) + np.uint64((p + 1) << 32))
        b, c = tx.mix(a ^ np.uint64(0xA5A5)), tx.mix(a ^ np.uint64(0x5A5A))
        r = -np.log(_uniform(a) * _uniform(a << np.uint64(23)))
        level = np.floor(log_weight / r + _uniform(b))
        cost = np.log(-np.log(_uniform(c) * _uniform(c << np.uint64(23)))) - r * (level - _uniform(b) + 1)
        slot = (found.row * PERMUTATIONS + p) * BINS + (b & np.uint64(BINS - 1)).astype(np.int64)
        # smallest cost per slot: costs as integers of the same order, below the slot's number
        bits = cost.astype(np.float32).view(np.int32).astype(np.int64)
        bits = np.where(bits < 0, ~bits & 0x7FFFFFFF, bits | 0x80000000)
        order = np.argsort(slot << 32 | bits)
        first = order[np.append(True, np.diff(slot[order]) != 0)] if len(order) else order
        out.reshape(-1)[slot[first]] = tx.mix(a[first] + level[first].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    return _filled(out)


def _filled(drawn: np.ndarray) -> np.ndarray:
    """Give each empty bin the draw of another bin of its row, chosen by a fixed random sequence."""
    n = drawn.shape[1]
    live = np.flatnonzero(drawn.any(axis=1))
    row, column = np.nonzero(drawn[live] == 0)
    row, source, attempt = live[row], drawn.copy(), 0
    while len(row):
        attempt += 1
        pick = (tx.mix(column.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(n)).astype(np.int64)
        value = source[row, pick]
        hit = value != 0
        drawn[row[hit], column[hit]] = tx.mix(value[hit] + column[hit].astype(np.uint64))
        row, column = row[~hit], column[~hit]
    return drawn


def most_different(n_shingles: np.ndarray) -> np.ndarray:
    """How many samples may differ between a text with so many shingles and one at the threshold.

    Few shingles fill few bins.  The rest borrow, so there are fewer independent samples.
    """
    draws = PERMUTATIONS * BINS * -np.expm1(-n_shingles / BINS)
    differ = (1 - SIMILARITY) * (1 - 0.5 ** PLANES)
    return np.ceil(PERMUTATIONS * BINS * (differ + DEVIATIONS * np.sqrt(differ * (1 - differ) / np.maximum(draws, 1)))).astype(np.int32)


def _sketches(docs: DataFrame, weights) -> DataFrame:
    """``node``, its band hashes, some bits of each sample and how many samples may differ, for texts with words."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in tx.pieces(batch.column("text")):
                found = shingles(piece)
                drawn = samples(found, weights.value, piece.rows)
                live = np.flatnonzero(drawn[:, 0])
                allowed = pa.array(most_different(np.bincount(found.row, minlength=piece.rows)[live]))
                drawn = drawn[live]
                bands = np.zeros((len(live), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = bands * tx.BASE + drawn[:, k::ROWS]
                bands = tx.mix(bands + np.arange(BANDS, dtype=np.uint64))
                planes = [np.packbits((drawn >> np.uint64(7 + k) & np.uint64(1)).astype(bool), axis=1).view(np.int64) for k in range(PLANES)]
                bits = np.concatenate(planes, axis=1)
                as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
                node = batch.column("node").slice(piece.first, piece.rows).take(pa.array(live))
                yield pa.RecordBatch.from_arrays([node, as_lists(bands), as_lists(np.ascontiguousarray(bits)), allowed], ["node", "bands", "bits", "allowed"])

    return docs.select("node", "text").mapInArrow(batches, "node binary, bands array<long>, bits array<long>, allowed int")


def _sets(docs: DataFrame) -> DataFrame:
    """``node`` with its shingles and their counts, as packed 32-bit numbers."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in tx.pieces(batch.column("text")):
                found = shingles(piece)
                ends = np.searchsorted(found.row, np.arange(piece.rows + 1)) * 4
                keys, counts = found.key.tobytes(), found.count.astype(np.uint32).tobytes()
                cut = lambda data: pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(piece.first, piece.rows), cut(keys), cut(counts)],
                                                 ["node", "keys", "counts"])

    return docs.select("node", "text").mapInArrow(batches, "node binary, keys binary, counts binary")


def weighted_jaccard(a: tuple[bytes, bytes], b: tuple[bytes, bytes], weights: np.ndarray) -> float:
    """Similarity of two packed sets: sum of smaller weights over sum of larger ones."""
    (ka, na), (kb, nb) = ([np.frombuffer(x, np.uint32) for x in side] for side in (a, b))
    at = np.minimum(np.searchsorted(kb, ka), len(kb) - 1)
    common = kb[at] == ka
    shared = np.dot(np.minimum(na[common], nb[at[common]]), weights[_cells(ka[common])])
    total = np.dot(na, weights[_cells(ka)]) + np.dot(nb, weights[_cells(kb)])
    return float(shared / (total - shared))


def _verified(pairs: DataFrame, sets: DataFrame, weights) -> DataFrame:
    """The pairs (``a, b``) whose sets are similar enough."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sides = [[(k.as_buffer(), n.as_buffer()) for k, n in zip(batch.column(f"{s}_keys"), batch.column(f"{s}_counts"))] for s in "ab"]
            keep = pa.array([weighted_jaccard(x, y, weights.value) >= SIMILARITY for x, y in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    side = lambda s: sets.select(F.col("node").alias(s), F.col("keys").alias(f"{s}_keys"), F.col("counts").alias(f"{s}_counts"))
    full = pairs.join(side("b"), "b").join(side("a"), "a")
    return full.select("a", "b", "a_keys", "a_counts", "b_keys", "b_counts").mapInArrow(batches, "a binary, b binary")


def _agree(a: str, b: str) -> Column:
    """Do enough samples of two sketches agree?  ``a`` and ``b`` are prefixes of ``bits`` and ``allowed``."""
    words = PERMUTATIONS * BINS // 64
    other = lambda k: F.get(F.col(f"{a}bits"), F.lit(k)).bitwiseXOR(F.get(F.col(f"{b}bits"), F.lit(k)))
    differ = [reduce(Column.bitwiseOR, [other(word + plane * words) for plane in range(PLANES)]) for word in range(words)]
    return reduce(Column.__add__, [F.bit_count(d) for d in differ]) <= F.greatest(f"{a}allowed", f"{b}allowed")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``text_key, root``: the class of every text that has near duplicates; ``text_key`` is the text's MD5.

    Every bucket's members are first compared with one of them, which joins most
    classes.  Members of a bucket that are still in different classes are then
    compared with each other, so no link between buckets' members is lost.
    """
    scratch = Scratch(docs.sparkSession, "near_dedup")
    texts = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node"), F.col("text"))
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))
    sketches = scratch.write(_sketches(texts, weights).dropDuplicates(["node"]), "sketches")
    # only the bucket and the node go through the shuffles; sketches join the few that share a bucket
    members = sketches.select("node", F.explode("bands").alias("bucket"))
    leader = F.min(F.struct(F.xxhash64("bucket", "node").alias("rank"), "node"))
    buckets = members.groupBy("bucket").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = scratch.write(members.join(buckets.select("bucket", F.col("leader.node").alias("leader")), "bucket"), "buckets")
    nodes = shared.select("node").distinct()
    bits = scratch.write(sketches.join(nodes, "node", "left_semi").select("node", "bits", "allowed"), "bits")
    scratch.drop("sketches")
    side = lambda s: bits.select(F.col("node").alias(s), F.col("bits").alias(f"{s}_bits"), F.col("allowed").alias(f"{s}_allowed"))
    led = shared.where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    pairs = led.join(side("a"), "a").join(side("b"), "b").where(_agree("a_", "b_")).select("a", "b")
    sets = scratch.write(_sets(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])), "sets")
    links = scratch.write(_verified(pairs, sets, weights), "links")
    classes = components(links, scratch, "first")

    known = shared.join(classes, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    open_ = scratch.write(known.join(mixed, "bucket", "left_semi").join(bits, "node"), "open")
    other = open_.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "bits", "allowed", "root")])
    pairs = (open_.join(other, "bucket").where((F.col("node") < F.col("other_node")) & (F.col("root") != F.col("other_root")) & _agree("", "other_"))
             .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    more = scratch.write(_verified(pairs, sets, weights), "more")
    classes = scratch.write(components(links.union(more), scratch, "second"), "classes")
    scratch.drop("buckets", "bits", "sets", "links", "open", "more")
    return classes.select(F.lower(F.hex("node")).alias("text_key"), F.lower(F.hex("root")).alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of each row; rows of one class are near or exact copies.

    The class id is the smallest ``doc_id`` in the class (null if all are null).
    Texts are compared without ASCII case and white space.  Null counts as the empty
    text; texts without words are copies only of equal texts.  Repeated rows and null
    ids are returned as they are; other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    classes = duplicate_classes(docs)
    rooted = rows.join(classes, "text_key", "left").select("doc_id", F.coalesce("root", "text_key").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(names, "root").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class: that with the smallest id, then text; its columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    rooted = rows.join(duplicate_classes(docs), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    rank = F.struct(F.col("id").isNull(), "id", "text_key")
    first = rooted.groupBy("root").agg(F.min(rank).alias("first")).select("first.id", "first.text_key")
    kept = rows.join(first, (rows.text_key == first.text_key) & rows.id.eqNullSafe(first.id), "left_semi")
    one = kept.groupBy("id", "text_key").agg(F.first("row").alias("row"))
    return one.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
