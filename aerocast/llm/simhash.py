"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A tree splits fingerprints by their Hamming distance to a vantage point.  Distances
obey the triangle inequality, so a fingerprint can only have partners on the other
side of a split if its own distance lies near the cut; only those fingerprints are
sent there as guests.  The top of the tree deals fingerprints to shards, and each
shard goes on splitting in its task.

Distances between random fingerprints hardly differ, which makes a tree over all 64
bits prune little.  Two fingerprints that differ in at most four bits differ in at most
one bit of some third of them, so there is one tree per third, with a bound of one bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerocast.llm.components import components
from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints are linked if at most this many bits differ.
MAX_BITS = 4
#: Bits of each tree, and how many of them may differ in one of the trees at least.
PARTS = [np.uint64((1 << 22) - 1), np.uint64(((1 << 21) - 1) << 22), np.uint64(((1 << 21) - 1) << 43)]
PART_BITS = MAX_BITS // len(PARTS)
ALL = np.uint64(2**64 - 1)
#: Fingerprints per shard on average; their number sets the depth of the top of the trees.
SHARD = 1 << 16
#: The cuts of the top of the trees are set on this many fingerprints.  They decide who is compared where, not the result.
SAMPLE = 1 << 14
#: Sets this small are compared directly.
LEAF = 192
#: A split must leave the larger side with less than this share of the set.
WORTHWHILE = 0.9
BLOCK_BYTES = 1 << 22
SPACE = re.compile(rb"[\x20\x09-\x0D]")


# ------------------------------------------------------------ fingerprints

def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in blocks of about ``BLOCK_BYTES``."""
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + BLOCK_BYTES)
        end = gap.end() if gap else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's four-word shingles."""
    ones, n, carry = np.zeros(64, np.int64), 0, []
    for words in _blocks(text.lower()):
        words = carry + words
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.append(0, ends[:-1] + 1)
        spans = zip(starts[:len(words) - SHINGLE_WORDS + 1].tolist(), ends[SHINGLE_WORDS - 1:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += _bit_counts(hashes)
        n += len(hashes)
        carry = words[1 - SHINGLE_WORDS:]
    if not n and carry:
        n, ones = 1, _bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(carry), SEED)], np.uint64))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the values have each of the 64 bits set, the lowest first."""
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 12):
        total += np.unpackbits(hashes[k:k + (1 << 12)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` of every row; the fingerprint is a signed long."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = [fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(batches, "doc_id long, bits long")


# ------------------------------------------------------------ trees

class Split(NamedTuple):
    """Near side: at most ``cut`` of the bits in ``mask`` differ from ``point``."""

    point: np.uint64
    mask: np.uint64
    bound: int  # how many bits of the mask a partner may differ in
    cut: int

    def distance(self, bits: np.ndarray) -> np.ndarray:
        return np.bitwise_count((bits ^ self.point) & self.mask).astype(np.int64)

    def deal(self, home: np.ndarray, guests: np.ndarray) -> tuple[tuple, tuple]:
        """Members and guests of the near and the far side.

        Partners on different sides meet on the far one, so only near members go there as guests.
        """
        at, guest_at = self.distance(home), self.distance(guests)
        near = at <= self.cut
        far_guests = np.concatenate([home[near & (at + self.bound > self.cut)], guests[guest_at + self.bound > self.cut]])
        return (home[near], guests[guest_at - self.bound <= self.cut]), (home[~near], far_guests)


def choose_split(home: np.ndarray, part: np.uint64) -> Split | None:
    """A split near the median distance to a member; by all bits where those of ``part`` don't separate."""
    for mask, bound in ((part, PART_BITS), (ALL, MAX_BITS)):
        point = home[len(home) // 2]
        at = np.bitwise_count((home ^ point) & mask).astype(np.int64)
        middle = int(np.median(at))
        for cut in (middle, middle - 1):
            larger = max((at <= cut).sum(), (at > cut - bound).sum())
            if cut >= 0 and larger < WORTHWHILE * len(home):
                return Split(point, mask, bound, cut)
    return None


class Top(NamedTuple):
    """Top of one tree: a split and its two sides, or the number of a shard."""

    split: Split | None
    near: "Top | None" = None
    far: "Top | None" = None
    shard: int = -1

    def deal(self, home: np.ndarray, guests: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if self.split is None:
            yield self.shard, home, guests
            return
        near, far = self.split.deal(home, guests)
        yield from self.near.deal(*near)
        yield from self.far.deal(*far)


def top_of_tree(sample: np.ndarray, part: np.uint64, depth: int, numbers: Iterator[int]) -> Top:
    split = choose_split(sample, part) if depth and len(sample) > 1 else None
    if split is None:
        return Top(None, shard=next(numbers))
    near = split.distance(sample) <= split.cut
    return Top(split, *(top_of_tree(side, part, depth - 1, numbers) for side in (sample[near], sample[~near])))


# ------------------------------------------------------------ links

def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as those between ``a`` and ``b``: each node with its component's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        lower = root.copy()
        np.minimum.at(lower, root[i], low)
        np.minimum.at(lower, root[j], low)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def compared(home: np.ndarray, guests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs among members, and of members with guests."""
    i, j = np.nonzero(np.bitwise_count(home[:, None] ^ np.concatenate([home, guests])) <= MAX_BITS)
    once = j > i
    return home[i[once]], np.concatenate([home, guests])[j[once]]


def grown(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every component of a dense set, which no split separates.

    Components grow from a seed.  What one has taken in is not compared again, so a
    large group costs its size times what lies outside it, not its square.
    """
    rest, a, b = np.unique(bits), [], []
    while len(rest):
        seed, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            front, edge = edge[:64], edge[64:]
            hit = np.zeros(len(rest), bool)
            for one in front:
                hit |= np.bitwise_count(rest ^ one) <= MAX_BITS
            if hit.any():
                a.append(rest[hit])
                b.append(np.full(hit.sum(), seed))
                edge, rest = np.concatenate([edge, rest[hit]]), rest[~hit]
    return (np.concatenate(a), np.concatenate(b)) if a else (bits[:0], bits[:0])


def shard_links(home: np.ndarray, guests: np.ndarray, part: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all partners among the members of a shard, and of members with guests."""
    found, size, stack = [], 0, [(home, guests)]
    while stack:
        home, guests = stack.pop()
        if not len(home):
            continue
        split = choose_split(home, part) if len(home) > LEAF else None
        if split:
            stack += split.deal(home, guests)
            continue
        if len(home) > LEAF:
            found.append(grown(np.concatenate([home, guests])))
        else:
            found += [compared(home, guests[k:k + (1 << 14)]) for k in range(0, max(1, len(guests)), 1 << 14)]
        size += len(found[-1][0])
        if size > 1 << 20:
            found = [stars(*map(np.concatenate, zip(*found)))]
            size = 0
    return stars(*map(np.concatenate, zip(*found))) if found else (home[:0], home[:0])


def links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (column ``bits``, distinct) with at most four different bits."""
    total = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("bits")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    depth = max(0, (total - 1).bit_length() - SHARD.bit_length() + 1)
    # the upper half of a shard's number says which tree it belongs to
    tops = [top_of_tree(sample, part, depth, count(k << 32)) for k, part in enumerate(PARTS)]

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for top in tops:
                for shard, home, guests in top.deal(bits, bits[:0]):
                    both = np.concatenate([home, guests]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(both), shard)), pa.array(both), pa.array(np.arange(len(both)) < len(home))],
                        ["shard", "bits", "home"])

    def link(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        bits, home = rows["bits"].to_numpy().view(np.uint64), rows["home"].to_numpy()
        a, b = shard_links(bits[home], bits[~home], PARTS[key[0].as_py() >> 32])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInArrow(deal, "shard long, bits long, home boolean").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Rows are linked if their fingerprints differ in at most four bits; the component id
    is the smallest ``doc_id`` that links reach (null if all are null).  A text of fewer
    than four words is one shingle.  Texts without words, null included, have the
    fingerprint zero and are linked like any other.  Repeated rows and null ids are
    returned as they are; other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs), "prints")
    distinct = scratch.write(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    linked = scratch.write(links(distinct.select("bits")), "links")
    roots = components(linked, scratch, "roots").withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = scratch.write(rooted.join(names, "root").select("bits", "component_id"), "named")
    scratch.drop("distinct", "links")
    return prints.join(named, "bits").select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def hex_digits(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
