import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from aerocast.llm import passage_dedup, text as tx
from aerocast.llm.passage_dedup import SuffixIndex, remove_passages, runs
from tests.llm import samples


def brute(rows):
    """For each row in order: its bytes not covered by a string of 100 that started before."""
    seen, out = set(), []
    for _, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i + 1:i + 101] = True
            seen.add(data[i:i + 100])
        out.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return out


def check(spark, rows):
    got = remove_passages(samples.table(spark, rows).repartition(3)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute(rows)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got)


@pytest.mark.parametrize("hot", [1000, 3])
def test_every_covered_byte_goes(spark, monkeypatch, hot):
    monkeypatch.setattr(passage_dedup, "HOT_ANCHOR", hot)
    rng = random.Random(11)
    shared = [samples.prose(rng, n) for n in (12, 20, 30, 60)]
    rows = []
    for i in range(60):
        parts = [samples.prose(rng, rng.randint(0, 25)) for _ in range(3)]
        for _ in range(2):
            p = rng.choice(shared)
            cut = rng.randint(0, len(p) // 2)
            parts.insert(rng.randint(0, 3), p[cut:cut + rng.randint(50, 400)])
        rows.append((i, "".join(parts)))
    rows += [(100 + i, t) for i, t in enumerate(samples.ODD_TEXTS)]
    rows += [(200, "x" * 99), (201, "x" * 100), (202, "x" * 101), (203, "ab" * 200), (204, rows[5][1]), (205, rows[5][1] + "!")]
    check(spark, rows)


def test_every_string_lies_in_one_run():
    text = samples.prose(random.Random(12), 80)
    (piece,) = tx.pieces(pa.array([text + text, "", text[:99], text[:100]]))
    _, _, row, start, size = runs(piece.data, piece.offsets)
    for r in range(4):
        own = sorted(s + k for q, s, m in zip(row, start, size) if q == r for k in range(m))
        assert own == list(range(max(0, len(piece.data[piece.offsets[r]:piece.offsets[r + 1]]) - 99)))


def test_index_knows_every_earlier_string():
    rng, index, seen = random.Random(13), SuffixIndex(), set()
    for _ in range(40):
        batch = [bytes([rng.randrange(3)]) * 99 + bytes([rng.randrange(200)]) for _ in range(rng.randint(1, 30))]
        known = index.add(np.array(batch, "S100"))
        for string, k in zip(batch, known):
            assert k == (string in seen)
            seen.add(string)
    sizes = [len(level) for level in index.levels]
    assert sum(sizes) == len(seen) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_odd_rows_and_empty_tables(spark):
    docs = samples.odd_table(spark)
    assert remove_passages(docs).count() == docs.count()
    assert remove_passages(docs.limit(0)).count() == 0
