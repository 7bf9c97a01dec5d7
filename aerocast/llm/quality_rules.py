"""Line-first quality rules: clean each text line by line, then judge what is left.

A line fails if it is mostly markup symbols, a row of links, shouted, a notice, or a
short fragment without closing punctuation.  A text is rejected if it has too
few words, repeats itself, or loses too many of its words with the failed lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.llm import text as tx
from aerocast.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
CLOSING = b".!?:;\"')]}"
#: Phrases of notices that sites repeat on every page.
BOILERPLATE = [
    b"all rights reserved", b"licensed under", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
    b"uses cookies", b"enable javascript", b"click here", b"subscribe to our", b"sign up for our", b"log in to", b"back to top"]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = T.StructType(
    [T.StructField(c, T.LongType()) for c in MEASURES]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("n_lost_words", T.LongType()),
       T.StructField("kept", T.BooleanType())])


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of the line's or the text's own size."""

    min_words: int = 10
    max_repeat_share: float = 0.2
    repeat_window: int = 5
    max_symbol_share: float = 0.1
    min_link_share: float = 0.25
    max_upper_share: float = 0.6
    min_notice_share: float = 0.1
    fragment_words: int = 3
    max_lost_share: float = 0.5


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SYMBOL, IS_CLOSING = _is(SYMBOLS), _is(CLOSING)
IS_UPPER, IS_LETTER = _is(bytes(range(65, 91))), _is(bytes([*range(65, 91), *range(97, 123)]))


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its row hold an equal one earlier; does it hold an equal one at all."""
    order = np.lexsort((hashes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_ = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return later, any_


def _find(data: bytes, phrases: list[bytes]) -> list[int]:
    """Where any of the phrases begins, once for each of its words."""
    found = []
    for phrase in phrases:
        at = data.find(phrase)
        while at >= 0:
            found += [at] * len(phrase.split())
            at = data.find(phrase, at + 1)
    return found


def judge(piece: tx.Piece, rules: Rules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Measures and verdict of each text; where its lines begin; which lines fail."""
    data, offsets, words = piece.data, piece.offsets, tx.words(piece)
    n_words = np.diff(words.first)

    # lines: they begin at each text's start and after each line feed
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(piece.rows), owner])
    order = np.argsort(row * (len(data) + 2) + starts)
    starts, row = starts[order], row[order]
    ends = np.append(starts[1:], len(data))
    is_last = np.append(row[1:] != row[:-1], True)
    ends = np.where(is_last, offsets[row + 1], ends - 1)

    def count(values: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.int32)
        np.cumsum(values, out=sums[1:], dtype=np.int32)
        return (sums[highs] - sums[lows]).astype(np.int64)

    line_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    lines = tx.span_hash(tx.prefix_sums(tx.byte_values()[data]), starts, ends)
    with_words = np.flatnonzero(line_words > 0)
    again, _ = _repeated(row[with_words], lines[with_words])

    # words covered by a window that the text holds more than once
    hashes = tx.span_hash(tx.prefix_sums(tx.byte_values()[data]), words.starts, words.ends)
    size = rules.repeat_window
    windows = tx.shingle_hash(hashes, size)
    whole = np.flatnonzero(words.row[:len(windows)] == words.row[size - 1:][:len(windows)])
    _, repeats = _repeated(words.row[whole], windows[whole])
    delta = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(delta, whole[repeats], 1)
    np.add.at(delta, whole[repeats] + size, -1)
    covered = np.cumsum(delta)[:-1] > 0

    visible = ~tx.IS_SPACE[data]
    chars = visible & ((data & 0xC0) != 0x80)
    symbols = IS_SYMBOL[data]
    measures = {
        "n_words": n_words,
        "word_chars": count(chars, offsets[:-1], offsets[1:]),
        "n_symbols": count(symbols, offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(row[with_words][again], minlength=piece.rows),
        "n_repeat_words": tx.per_row(covered, words.first),
    }
    base_failed = (n_words < rules.min_words) | (measures["n_repeat_words"] > rules.max_repeat_share * n_words)

    line_chars, line_symbols = count(chars, starts, ends), count(symbols, starts, ends)
    links, letters = count(data == ord("|"), starts, ends), count(IS_LETTER[data], starts, ends)
    last = words.ends[np.maximum(np.searchsorted(words.starts, ends) - 1, 0)] - 1 if len(words.ends) else ends
    closed = (line_words > 0) & (IS_CLOSING[data[last]] | (data[last] >= 0x80)) if len(data) else line_words > 0
    failed = (line_symbols > rules.max_symbol_share * line_chars) & (line_symbols > 2)
    failed |= (links >= 2) & (links >= rules.min_link_share * line_words)
    failed |= (count(IS_UPPER[data], starts, ends) > rules.max_upper_share * letters) & (letters >= 20)
    failed |= ~closed & (line_words < rules.fragment_words)
    notices = np.array(_find(data.tobytes().lower(), BOILERPLATE), np.int64)
    notice_words = np.bincount(np.searchsorted(starts, notices, "right") - 1, minlength=len(starts))
    failed |= (notice_words > 0) & (notice_words >= rules.min_notice_share * line_words)
    failed &= line_words > 0

    lost = np.bincount(row[failed], line_words[failed], piece.rows).astype(np.int64)
    kept = ~base_failed & (lost <= rules.max_lost_share * n_words)
    return measures | {"base_failed": base_failed, "n_lost_words": lost, "kept": kept}, starts, failed


def _clean(piece: tx.Piece, starts: np.ndarray, failed: np.ndarray) -> list[bytes]:
    """The texts without their failed lines."""
    drop = np.zeros(len(piece.data) + 1, np.int8)
    ends = np.append(starts[1:], len(piece.data))
    np.add.at(drop, starts[failed], 1)
    np.add.at(drop, ends[failed], -1)
    keep = np.cumsum(drop[:-1], dtype=np.int8) == 0
    left, at = piece.data[keep].tobytes(), np.append(0, np.cumsum(keep))[piece.offsets]
    return [left[a:b] for a, b in zip(at[:-1], at[1:])]


def _judged(docs: DataFrame, rules: Rules, clean: bool) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside its verdict (and cleaned text)."""
    fields = T.StructType([*VERDICT, *([T.StructField("text", T.StringType())] if clean else [])])
    packed = docs.select(F.struct("*").alias("row"))
    text = [c.lower() for c in docs.columns].index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for piece in tx.pieces(batch.column("row").field(text)):
                found, starts, failed = judge(piece, rules)
                columns = [pa.array(found[f.name]) for f in VERDICT]
                if clean:
                    columns.append(pa.array(_clean(piece, starts, failed), pa.binary()).cast(pa.string()))
                verdict = pa.StructArray.from_arrays(columns, fields.names)
                row = batch.column("row").slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays([row, verdict], ["row", "verdict"])

    return packed.mapInArrow(batches, T.StructType([packed.schema["row"], T.StructField("verdict", fields)]))


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``doc_id`` and verdict (see ``VERDICT``) of each row of ``docs``.

    Null text counts as empty and fails for having too few words.  Every row is
    judged by itself: repeated rows get equal verdicts, a null id is returned as
    it is, other columns are ignored, and an empty table gives an empty result.
    """
    return _judged(docs.select("doc_id", "text"), rules, clean=False).select("row.doc_id", "verdict.*")


def keep_good_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows that pass, their failed lines taken out of ``text``; other columns stay as they are."""
    judged = _judged(docs, rules, clean=True).where("verdict.kept")
    return judged.select(*[F.col("verdict.text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_rules(read_table(spark, data_dir, "documents"))
