"""Score texts with a small causal self-attention model over subwords.

The model reads a text in overlapping windows and scores every subword once, each
with at least some context.  It predicts one of ``CLASSES`` classes: frequent
subwords stand for themselves, the rest share two classes.  Classes lie in groups
of ``GROUP``, and the model first predicts the group, then the class within it.
Frequencies of subwords and of what follows what come from all training documents,
and all of them fit the weights.  A word's probability is
the mean of what the attention model and the word frequencies of all training
documents give it.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.llm import text as tx
from aerocast.llm.scratch import Scratch
from aerocast.sources.tables import read_table

CLASSES, GROUP, SIZE = 256, 16, 16
GROUPS = CLASSES // GROUP
#: Subwords scored per window, and the most earlier ones that it sees besides.
SCORED, CONTEXT = 24, 8
WINDOW = SCORED + CONTEXT
#: How far each position that a window scores lies behind each place that the window sees.
DISTANCE = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
#: Stands for places before a text; ``CLASSES`` stands for its start.
HIDDEN = CLASSES + 1
#: Adds up the chances of groups, and those of classes in a group.
HALVES = np.repeat(np.eye(2, dtype=np.float32), GROUP, 0)
#: Training documents that one task fits the weights on.
SAMPLE_DOCS = 2500
#: Least number of steps of a first fit; few texts are passed over several times.
STEPS, BATCH, RATE = 400, 128, 0.01
#: Word counts sent to every task; rarer words are looked up by a join.
COMMON_WORDS = 1 << 17
CACHED_WORDS = 500_000
SMOOTHING = 0.1
#: Stands for a text's end among the hashes of words.
END = np.uint64(1)


def word_hashes(piece: tx.Piece, words: tx.Words) -> np.ndarray:
    return tx.span_hash(tx.prefix_sums(tx.byte_values(lower=True)[piece.data]), words.starts, words.ends) | np.uint64(2)


class Pieces(NamedTuple):
    """Subwords of texts that lie end to end; each text's end is a word of its own."""

    ids: np.ndarray
    size: np.ndarray  # subwords of each word
    words: np.ndarray  # hash of each word
    first: np.ndarray  # index of each text's first word, then the number of words

    @property
    def lengths(self) -> np.ndarray:
        """Subwords of each text."""
        return np.add.reduceat(self.size, self.first[:-1])

    @classmethod
    def joined(cls, piece: tx.Piece, subwords: pa.Array) -> Pieces:
        """The texts of a piece with their ``subwords`` as ``split_texts`` gives them."""
        words = tx.words(piece)
        packed = np.concatenate([p.data for p in tx.pieces(subwords)]).view(np.int32)
        size = np.diff(np.append(np.flatnonzero(packed & 1), len(packed)))
        return cls(packed >> 1, size, np.insert(word_hashes(piece, words), words.first[1:], END), words.first + np.arange(len(words.first)))


class Subwords:
    """Subword ids of lower-cased words, from a SentencePiece model; its end mark closes each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end, self.unknown = self.model.eos_id(), self.model.unk_id()
        self.starts_word = np.array([self.model.id_to_piece(i).startswith("▁") for i in range(self.model.get_piece_size())])
        self.starts_word[self.end] = True
        self._forget()

    def _forget(self) -> None:
        """Known words by ascending hash: where their subwords begin in ``ids``, and how many there are."""
        self.known, self.at, self.size = np.array([END]), np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end], np.int32)

    def _learn(self, piece: tx.Piece, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        hashes, one = np.unique(hashes, return_index=True)
        lower = piece.data.tobytes().lower()
        texts = [lower[a:b].decode("utf-8", "replace") for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        found = [ids or [self.unknown] for ids in self.model.encode(texts, num_threads=1)]
        size = np.array([len(ids) for ids in found])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.ids = np.append(self.ids, np.array([i for ids in found for i in ids], np.int32))

    def of_piece(self, piece: tx.Piece) -> Pieces:
        words = tx.words(piece)
        hashes = word_hashes(piece, words)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes)
        if len(new):
            self._learn(piece, hashes[new], words.starts[new], words.ends[new])
            at = np.searchsorted(self.known, hashes)
        hashes, at = np.insert(hashes, words.first[1:], END), np.insert(at, words.first[1:], 0)  # no word has a smaller hash than an end
        size = self.size[at]
        begin = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.at[at] - begin, size) + np.arange(size.sum())]
        return Pieces(ids, size, hashes, words.first + np.arange(len(words.first)))

    def of_text(self, text: bytes) -> tuple[list[int], list[int]]:
        """Ids of a text with its end, and how many of them each word has."""
        found = self.of_piece(tx.Piece(0, np.frombuffer(text, np.uint8), np.array([0, len(text)])))
        return found.ids.tolist(), found.size.tolist()


def read_subwords(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` (default: the setting TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def starting_groups(count: np.ndarray, starts_word: np.ndarray) -> int:
    """Number of groups for subwords that start a word, by their share of the frequent ones."""
    frequent = np.argsort(-count, kind="stable")[:CLASSES - 2]
    return int(np.clip(round(starts_word[frequent].mean() * GROUPS), 1, GROUPS - 1))


def subword_classes(count: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Class of each subword, from how often each occurs; those that start a word lie in the first groups."""
    split = starting_groups(count, starts_word) * GROUP
    class_of = np.where(starts_word, split - 1, CLASSES - 1)
    order = np.argsort(-count, kind="stable")
    for kind, low, high in ((starts_word, 0, split), (~starts_word, split, CLASSES)):
        frequent = order[kind[order]][:high - low - 1]
        class_of[frequent] = low + np.arange(len(frequent))
    return class_of


def transitions(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each class follows each; the last row follows nothing: a text's first subword."""
    before = np.append(CLASSES, classes[:-1])
    before[np.cumsum(lengths) - lengths] = CLASSES
    return np.bincount(before * CLASSES + classes, minlength=(CLASSES + 1) * CLASSES)


def _row_sums(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows that belong to each of ``n`` places."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    place = at.take(order)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[place[first]] = np.add.reduceat(rows.take(order, 0), first)
    return out


def _exp(logit: np.ndarray) -> np.ndarray:
    """Exponents in place of logits, which all lie near zero; the limits only keep sums finite and above zero."""
    np.clip(logit, np.float32(-40), np.float32(40), out=logit)
    return np.exp(logit, out=logit)


class Pass(NamedTuple):
    """What the model finds for some windows, and what its gradient needs.

    Positions inside the texts are ordered by the group of their class: ``place``
    holds where they stand in the windows.
    """

    pair: np.ndarray  # classes of each query and key, as one number
    seen: np.ndarray
    value: np.ndarray
    weight: np.ndarray  # of each key for each query; they add up to ``total``
    total: np.ndarray
    mixed: np.ndarray
    place: np.ndarray
    own: np.ndarray  # class at each position
    cuts: np.ndarray  # where each group's positions begin
    chance: np.ndarray  # of each group, then of each class in the right group


class Attention:
    """One attention head over earlier subwords, added to what the last subword alone predicts."""

    def __init__(self, texts: list[list[int]], starts_word: np.ndarray, seed: int = 5,
                 count: np.ndarray | None = None, table: np.ndarray | None = None):
        """``count`` of subwords and ``table`` of transitions are those of ``texts`` if not given."""
        rng = np.random.default_rng(seed)
        ids = np.concatenate([np.array(t) for t in texts]) if texts else np.zeros(0, int)
        lengths = np.array([len(t) for t in texts], int)
        if count is None:
            count = np.bincount(ids, minlength=len(starts_word))
        self.class_of, self.starting = subword_classes(count, starts_word), starting_groups(count, starts_word)
        count = count + 0.5
        self.in_class = np.log(count / np.bincount(self.class_of, count, CLASSES)[self.class_of]).astype(np.float32)
        if table is None:
            table = transitions(self.class_of[ids], lengths)
        table = table.reshape(CLASSES + 1, CLASSES)
        overall = (table.sum(0) + 1) / (table.sum() + CLASSES)
        last = ((table + 20 * overall) / (table.sum(1, keepdims=True) + 20)).reshape(CLASSES + 1, GROUPS, GROUP)
        new = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        # for each last class and right group: what they alone say of all groups, and of the group's classes
        group = np.broadcast_to(last.sum(2)[:, None], last.shape)
        self.after = np.log(np.concatenate([group, last / last.sum(2, keepdims=True)], 2)).astype(np.float32).reshape(-1, GROUPS + GROUP)
        self.weights = {
            "seen": new(CLASSES + 1, 3 * SIZE),  # query, key and value
            "distance": -0.3 * np.arange(WINDOW, dtype=np.float32), "to_group": new(SIZE, GROUPS), "out": new(GROUPS, SIZE, GROUP)}
        if texts:
            self.fit(self.class_of[ids], lengths, STEPS, RATE)

    @staticmethod
    def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that each window scores (over all texts end to end), and where its text starts."""
        n = -(-lengths // SCORED)
        begin = np.cumsum(lengths) - lengths
        text = np.repeat(np.arange(len(lengths)), n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return begin[text] + nth * SCORED, begin[text]

    @staticmethod
    def _stream(classes: np.ndarray) -> np.ndarray:
        """What a window shows, by its first position: all that it may see, then what comes last."""
        padded = np.zeros(len(classes) + CONTEXT + 1 + SCORED, np.int64)
        padded[CONTEXT + 1:-SCORED] = classes
        return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)

    def _tables(self) -> tuple[np.ndarray, ...]:
        """What depends on the weights only: weight of each pair of classes and distance, values, and each group's outputs."""
        seen, out = self.weights["seen"], self.weights["out"]
        pairs = np.zeros((CLASSES + 1, HIDDEN + 1), np.float32)
        pairs[:, :HIDDEN] = _exp(seen[:, :SIZE] @ seen[:, SIZE:2 * SIZE].T)
        near = np.where(DISTANCE < 0, np.float32(0), _exp(self.weights["distance"][np.maximum(DISTANCE, 0)]))
        value = np.append(seen[:, 2 * SIZE:], np.zeros((1, SIZE), np.float32), 0)
        return pairs, near, value, np.concatenate([np.broadcast_to(self.weights["to_group"], out.shape), out], 2)

    def _forward(self, tables: tuple[np.ndarray, ...], stream: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Pass:
        pairs, near, value, outputs = tables
        shown = stream[first]
        starting = np.flatnonzero(first == begin)  # all other windows have their whole context in the text
        shown[starting, :CONTEXT], shown[starting, CONTEXT] = HIDDEN, CLASSES
        seen = shown[:, :WINDOW]
        pair = seen[:, CONTEXT:, None] * (HIDDEN + 1) + seen[:, None, :]
        # looked up: a product of queries and keys, and exponents, would take longer
        weight = pairs.take(pair, mode="clip")
        weight *= near
        value = value.take(seen, 0)
        mixed, total = (weight @ value).reshape(-1, SIZE), weight.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)
        place = np.flatnonzero(np.arange(SCORED) < (end - first)[:, None])
        own = shown[:, CONTEXT + 1:].reshape(-1).take(place)
        order = np.argsort((own // GROUP).astype(np.uint8), kind="stable")
        place, own = place.take(order), own.take(order)
        mixed, total, last = mixed.take(place, 0), total.take(place)[:, None], seen[:, CONTEXT:].reshape(-1).take(place)
        mixed /= total
        cuts = np.searchsorted(own, np.arange(GROUPS + 1) * GROUP)
        # Products are taken window by window or group by group: large ones would start threads, which tasks side by side lack cores for.
        chance = np.empty((len(own), GROUPS + GROUP), np.float32)
        for output, a, b in zip(outputs, cuts[:-1], cuts[1:]):
            np.matmul(mixed[a:b], output, out=chance[a:b])
        chance += self.after.take(last * GROUPS + own // GROUP, 0)
        halves = _exp(chance).reshape(-1, 2, GROUP)
        halves /= (chance @ HALVES)[:, :, None]
        return Pass(pair, seen, value, weight, total, mixed, place, own, cuts, chance)

    def _gradient(self, found: Pass, outputs: np.ndarray, back: dict[str, np.ndarray]) -> None:
        """Write the gradient of the windows' cross-entropy to ``back``; the chances in ``found`` are used up."""
        seen, error, windows = self.weights["seen"], found.chance, len(found.seen)
        row = np.arange(len(found.own)) * (GROUPS + GROUP)
        error.reshape(-1)[row + found.own // GROUP] -= 1
        error.reshape(-1)[row + GROUPS + found.own % GROUP] -= 1
        to_output, inner = np.empty_like(outputs), np.empty_like(found.mixed)
        for g, (a, b) in enumerate(zip(found.cuts[:-1], found.cuts[1:])):
            np.matmul(found.mixed[a:b].T, error[a:b], out=to_output[g])
            np.matmul(error[a:b], outputs[g].T, out=inner[a:b])
        back["to_group"][:], back["out"][:] = to_output[:, :, :GROUPS].sum(0), to_output[:, :, GROUPS:]
        inner /= found.total
        to_mixed, level = np.zeros((windows * SCORED, SIZE), np.float32), np.zeros(windows * SCORED, np.float32)
        to_mixed[found.place], level[found.place] = inner, np.einsum("ij,ij->i", inner, found.mixed)
        to_mixed = to_mixed.reshape(windows, SCORED, SIZE)
        to_score = to_mixed @ found.value.transpose(0, 2, 1)
        to_score -= level.reshape(windows, SCORED, 1)
        to_score *= found.weight
        to_pair = np.bincount(found.pair.reshape(-1), to_score.reshape(-1), (CLASSES + 1) * (HIDDEN + 1))
        to_pair = to_pair.astype(np.float32).reshape(CLASSES + 1, HIDDEN + 1)[:, :HIDDEN]
        to_value = found.weight.transpose(0, 2, 1) @ to_mixed
        np.matmul(to_pair, seen[:, SIZE:2 * SIZE], out=back["seen"][:, :SIZE])
        np.matmul(to_pair.T, seen[:, :SIZE], out=back["seen"][:, SIZE:2 * SIZE])
        back["seen"][:, 2 * SIZE:] = _row_sums(to_value.reshape(-1, SIZE), found.seen.reshape(-1), HIDDEN + 1)[:HIDDEN]
        back["distance"][:] = np.bincount(np.maximum(DISTANCE, 0).reshape(-1), to_score.sum(0).reshape(-1), WINDOW)

    def _flat(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """A copy of all weights in one array, and each of them as a view of it."""
        flat = np.concatenate([v.reshape(-1) for v in self.weights.values()])
        ends = np.cumsum([v.size for v in self.weights.values()])
        return flat, {k: x.reshape(v.shape) for (k, v), x in zip(self.weights.items(), np.split(flat, ends[:-1]))}

    def fit(self, classes: np.ndarray, lengths: np.ndarray, least_steps: int, top_rate: float, seed: int = 6) -> None:
        """Adam on the cross-entropy of all windows, in whole passes: one, or as many as ``least_steps`` take."""
        first, begin = self.windows(lengths)
        end, stream = np.repeat(np.cumsum(lengths), -(-lengths // SCORED)), self._stream(classes)
        rng = np.random.default_rng(seed)
        steps = -(-len(first) // BATCH)
        steps *= max(1, -(-least_steps // steps))
        slope, back = self._flat()
        flat, self.weights = self._flat()
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        waiting = np.zeros(0, int)
        for step in range(1, steps + 1):
            if not len(waiting):
                waiting = rng.permutation(len(first))
            pick, waiting = waiting[:BATCH], waiting[BATCH:]
            tables = self._tables()
            found = self._forward(tables, stream, first[pick], begin[pick], end[pick])
            self._gradient(found, tables[-1], back)
            slope *= np.float32(1 / len(found.own))
            falling = top_rate * min(1, 2 * (1 - (step - 1) / steps))
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope ** 2 - square)
            flat -= np.float32(falling / (1 - 0.9 ** step)) * mean / (np.sqrt(square * np.float32(1 / (1 - 0.99 ** step))) + np.float32(1e-7))

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each subword, and of a word's start at its place; texts lie end to end."""
        first, begin = self.windows(lengths)
        end, stream, tables = np.repeat(np.cumsum(lengths), -(-lengths // SCORED)), self._stream(self.class_of[ids]), self._tables()
        chance, start = np.zeros(len(ids), np.float32), np.zeros(len(ids), np.float32)
        starting = (np.arange(GROUPS + GROUP) < self.starting).astype(np.float32)
        for low in range(0, len(first), 2 * BATCH):
            part = slice(low, low + 2 * BATCH)
            found = self._forward(tables, stream, first[part], begin[part], end[part])
            at, row = (first[part][:, None] + np.arange(SCORED)).reshape(-1).take(found.place), np.arange(len(found.own)) * (GROUPS + GROUP)
            chance[at] = found.chance.take(row + found.own // GROUP) * found.chance.take(row + GROUPS + found.own % GROUP)
            start[at] = found.chance @ starting
        return np.log(chance) + self.in_class[ids], np.log(start)

    def words(self, texts: Pieces) -> np.ndarray:
        """Natural log probability of each word (and end) of the texts, given all before it.

        A word's probability holds that it ends there, which is that a word starts next.
        """
        chance, start = self.score(texts.ids, texts.lengths)
        first = np.cumsum(texts.size) - texts.size
        follow = np.append(start, 0)[first + texts.size]
        follow[texts.first[1:] - 1] = 0  # nothing follows an end
        return np.add.reduceat(chance, first).astype(np.float64) - start[first] + follow


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; a word is known by its hash, and each text has an end."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            hashes = [word_hashes(piece, tx.words(piece)) for piece in tx.pieces(batch.column("text"))]
            word, n = np.unique(np.concatenate([*hashes, np.full(len(batch), END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(table: DataFrame, column: str, size: int, count: Callable[[tx.Piece], np.ndarray]) -> np.ndarray:
    """Sum over a column of what ``count`` makes of its pieces: an array of ``size`` numbers."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in rows:
            for piece in tx.pieces(batch.column(column)):
                total += count(piece)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["at", "n"])

    found = table.select(column).mapInArrow(batches, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def split_texts(texts: DataFrame, subwords: bytes) -> DataFrame:
    """All columns, and ``subwords``: 32-bit numbers, twice the id and one more where a word begins."""
    shared = texts.sparkSession.sparkContext.broadcast(subwords)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Subwords(shared.value)
        for batch in rows:
            for piece in tx.pieces(batch.column("text")):
                found = split.of_piece(piece)
                packed = found.ids * np.int32(2)
                packed[np.cumsum(found.size) - found.size] += 1
                ends = pa.array(np.append(0, np.cumsum(found.lengths) * 4).astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), piece.rows, [None, ends.buffers()[1], pa.py_buffer(packed)])
                yield batch.slice(piece.first, piece.rows).append_column("subwords", column)

    return texts.mapInArrow(batches, T.StructType([*texts.schema.fields, T.StructField("subwords", T.BinaryType())]))


def _ids(piece: tx.Piece) -> np.ndarray:
    return piece.data.view(np.int32) >> 1


def _classes(texts: DataFrame, class_of: np.ndarray) -> DataFrame:
    """``part, classes``: the class of each subword of each text, one byte each."""
    shared = texts.sparkSession.sparkContext.broadcast(class_of.astype(np.uint8))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in tx.pieces(batch.column("subwords")):
                ends = pa.array((piece.offsets // 4).astype(np.int32))
                classes = pa.Array.from_buffers(pa.binary(), piece.rows, [None, ends.buffers()[1], pa.py_buffer(shared.value[_ids(piece)])])
                yield pa.RecordBatch.from_arrays([batch.column("part").slice(piece.first, piece.rows), classes], ["part", "classes"])

    return texts.select("part", "subwords").mapInArrow(batches, "part long, classes binary")


def _fitted(texts: DataFrame, parts: int, model: Attention, least_steps: int, rate: float) -> Attention:
    """The model with weights fitted on all ``texts``: each ``part`` of them by itself, then the mean of their weights."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def fit(part: pa.Table) -> pa.Table:
        own = copy.copy(shared.value)
        own.weights = {k: v.copy() for k, v in own.weights.items()}
        column = part["classes"].cast(pa.large_binary()).combine_chunks()
        found = list(tx.pieces(column.take(pc.sort_indices(column))))
        own.fit(np.concatenate([p.data for p in found]).astype(np.int64), np.concatenate([np.diff(p.offsets) for p in found]), least_steps, rate)
        weights = np.concatenate([v.reshape(-1) for v in own.weights.values()])
        return pa.table({"at": pa.array(np.arange(len(weights)), pa.int32()), "weight": weights.astype(np.float64)})

    # Classes are small but take long to fit on, so Spark must not join the parts into few tasks by their size.
    dealt = texts.repartition(2 * parts, "part")
    found = dealt.groupBy("part").applyInArrow(fit, "at int, weight double").groupBy("at").agg(F.avg("weight").alias("weight")).toArrow()
    if len(found):
        mean = np.zeros(len(found), np.float32)
        mean[found["at"].to_numpy()] = found["weight"].to_numpy()
        ends = np.cumsum([v.size for v in model.weights.values()])
        model.weights = {k: x.reshape(v.shape) for (k, v), x in zip(model.weights.items(), np.split(mean, ends[:-1]))}
    return model


def fit_attention(training: DataFrame, n_texts: int, subwords: bytes) -> Attention:
    """The model of ``n_texts`` training documents (``doc_id, text``).

    The documents are dealt into parts.  The first part gives the first weights, which
    all others then fit further, in parallel.  Texts are split here if they do not
    come with their ``subwords``.
    """
    scratch = Scratch(training.sparkSession, "self_attention")
    starts, made = Subwords(subwords).starts_word, ["classes"]
    if "subwords" not in training.columns:
        training = scratch.write(split_texts(training, subwords), "split", "zstd")
        made.append("split")
    count = _summed(training, "subwords", len(starts), lambda piece: np.bincount(_ids(piece), minlength=len(starts)))
    parts = max(1, -(-n_texts // SAMPLE_DOCS))
    dealt = training.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"), "subwords")
    dealt = scratch.write(_classes(dealt, subword_classes(count, starts)), "classes")
    table = _summed(dealt, "classes", (CLASSES + 1) * CLASSES, lambda piece: transitions(piece.data.astype(np.int64), np.diff(piece.offsets)))
    model = _fitted(dealt.where("part = 0"), 1, Attention([], starts, count=count, table=table), STEPS, RATE)
    if parts > 1:
        model = _fitted(dealt.where("part > 0"), parts - 1, model, 1, RATE / 5)
    scratch.drop(*made)
    return model


def score_texts(docs: DataFrame, subwords: bytes) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row.

    Tokens are words without regard to ASCII case, and one end per text.  Documents
    whose id has a CRC-32 divisible by ten are held out of training; a null id counts
    as empty and is held out.  ``base_score`` is the log10 probability by smoothed
    word frequency, ``score`` that of the model.  Null text is empty.  Repeated rows
    are returned as they are; other columns are ignored; an empty table gives an
    empty result, and if all rows are held out the model knows no words.
    """
    scratch = Scratch(docs.sparkSession, "self_attention")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    # split once for all steps, as this takes as long as scoring
    rows = scratch.write(split_texts(docs.select("doc_id", "text", held_out.alias("held_out")), subwords), "split", "zstd")
    training = rows.where("not held_out")
    counts = scratch.write(count_words(training), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                       F.coalesce(F.sum(F.when(F.col("word") == int(END), F.col("n"))), F.lit(0)).alias("texts")).first()
    train_tokens, floor = total["n"], total["n"] + SMOOTHING * (total["v"] + 1)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common = sorted(zip(common["word"].to_numpy().view(np.uint64).tolist(), common["n"].to_pylist()))
    model = fit_attention(training, total["texts"], subwords)
    known, known_n = np.array([w for w, _ in common] or [0], np.uint64), np.array([n for _, n in common] or [0], np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((model, known, known_n))
    mixed = lambda word, base: np.log10((np.exp(word) + 10.0 ** base) / 2)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_n = shared.value
        for batch in rows:
            for piece in tx.pieces(batch.column("text"), 1 << 18):
                found = Pieces.joined(piece, batch.column("subwords").slice(piece.first, piece.rows))
                hashes, first, word = found.words, found.first, model.words(found)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                rare = known[at] != hashes
                base = np.log10((known_n[at] + SMOOTHING) / floor)
                per_row = lambda x: np.add.reduceat(np.where(rare, 0.0, x), first[:-1])
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[first].astype(np.int32)), pa.array(x[rare]))
                part = batch.slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(np.diff(first)), pa.array(per_row(base)),
                    pa.array(per_row(mixed(word, base))), lists(hashes.view(np.int64)), lists(word)],
                    ["doc_id", "held_out", "n_tokens", "base", "model", "words", "chances"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(batches, f"doc_id {kind}, held_out boolean, n_tokens long, base double, model double, "
                                      "words array<long>, chances array<double>")
    scored = scratch.write(scored.withColumn("id", F.monotonically_increasing_id()), "scored")
    scratch.drop("split")
    rare = scored.select("id", F.explode(F.arrays_zip("words", "chances")).alias("w")).select("id", "w.words", "w.chances")
    base = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / floor)
    rest = (rare.join(counts.withColumnRenamed("word", "words"), "words", "left").withColumn("base", base)
            .groupBy("id").agg(F.sum("base").alias("rare_base"), F.count("n").alias("rare_known"), F.count("*").alias("n_rare"),
                               F.sum(F.log10((F.exp("chances") + F.pow(F.lit(10.0), "base")) / 2)).alias("rare_model")))
    or_0 = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rest, "id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - or_0("n_rare") + or_0("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("base") + or_0("rare_base")).alias("base_score"),
        (F.col("model") + or_0("rare_model")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the model and under word frequencies."""
    return score_texts(read_table(spark, data_dir, "documents"), read_subwords())
