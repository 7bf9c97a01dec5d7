"""Word-piece token counts without building pieces.

Greedy longest-match splitting of a word is one walk through a trie of the
vocabulary.  Where the trie has no next letter, a failure link leads to the node
for what is left after the pieces that are certain by then, and the link carries
their number, so that every letter is read once.  A letter that no piece spells
counts as its UTF-8 bytes, for which vocabularies of this kind hold one piece each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerocast.llm import text as tx
from aerocast.sources.tables import read_table

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
CACHED_WORDS = 500_000


class PieceCounter(dict):
    """Maps a word (bytes) to its number of pieces; answers for up to ``CACHED_WORDS`` words are kept.

    Letters that are no piece by themselves cost as many pieces as they have bytes.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in vocabulary:
            node = 0
            for letter in piece:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            ends.add(node)
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for letter, child in self.next[node].items():
                    self._link(node, letter, child, child in ends)
            level = [child for node in level for child in self.next[node].values()]

    def _link(self, node: int, letter: str, child: int, is_piece: bool) -> None:
        if is_piece:
            self.popped[child] = 1
        elif node == 0:
            self.popped[child] = len(letter.encode())
        else:
            self.fail[child], self.popped[child] = self._step(self.fail[node], letter, self.popped[node])

    def _step(self, node: int, letter: str, count: int) -> tuple[int, int]:
        """Read a letter: the next node, and ``count`` with the pieces that are certain by then."""
        while node and letter not in self.next[node]:
            count += self.popped[node]
            node = self.fail[node]
        if letter in self.next[node]:
            return self.next[node][letter], count
        return 0, count + len(letter.encode())

    def pieces(self, word: str) -> int:
        node, count = 0, 0
        for letter in WORD_START + word:
            node, count = self._step(node, letter, count)
        while node:
            count += self.popped[node]
            node = self.fail[node]
        return count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.pieces(word.decode("utf-8", "replace"))
        return count


def read_vocabulary(folder: str | None = None) -> list[str]:
    """Ordinary pieces of the SentencePiece model in ``folder`` (default: the setting TOKENIZER_DIR)."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of each row; words are runs without ASCII white space.

    Null and blank texts have no words and no tokens.  Repeated rows and null ids
    are returned as they are; other columns are ignored; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in rows:
            words, tokens = [], []
            for piece in tx.pieces(batch.column("text")):
                data = piece.data.tobytes()
                for start, end in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()):
                    found = data[start:end].split()
                    words.append(len(found))
                    tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary())
