import random

import numpy as np
import pyarrow as pa

from aerocast.llm import near_dedup as nd
from aerocast.llm import text as tx
from tests.llm import samples


def edited(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "".join(rng.choices(samples.SYLLABLES, k=5))
    return " ".join(words)


def packed(texts):
    (piece,) = tx.pieces(pa.array(texts))
    found = nd.shingles(piece)
    ends = np.searchsorted(found.row, np.arange(piece.rows + 1))
    return found, [(found.key[a:b].tobytes(), found.count[a:b].astype(np.uint32).tobytes()) for a, b in zip(ends[:-1], ends[1:])]


def brute_classes(texts, weights):
    """Classes by comparing all pairs."""
    _, sets = packed([t or "" for t in texts])
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or (sets[i][0] and sets[j][0] and nd.weighted_jaccard(sets[i], sets[j], weights) >= nd.SIMILARITY):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


def test_samples_agree_as_often_as_the_sets_are_similar():
    rng = random.Random(2)
    weights = np.linspace(0.85, 1, nd.CELLS).astype(np.float32)
    texts = []
    for n in (30, 60, 100, 400):
        for changes in (1, 2, 4, 8):
            base = samples.prose(rng, n)
            texts += [base, edited(rng, base, changes * n // 100 + 1)] * 4
    found, sets = packed(texts)
    drawn = nd.samples(found, weights, len(texts))
    errors = [np.mean(drawn[i] == drawn[i + 1]) - nd.weighted_jaccard(sets[i], sets[i + 1], weights) for i in range(0, len(texts), 2)]
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.2


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [*samples.ODD_TEXTS]
    for size in (1, 2, 3, 30):
        for _ in range(6):
            base = samples.prose(rng, rng.randint(60, 150))
            texts += [base, base.upper().replace("É", "é")] + [edited(rng, base, rng.randint(1, 4)) for _ in range(size)]
    docs = samples.table(spark, list(enumerate(texts)))
    expected = brute_classes(texts, nd.shingle_weights(docs))
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    wrong = [i for i, c in enumerate(expected) if got[i] != c]
    assert len(got) == len(texts) and len(wrong) <= 1, wrong


def test_one_of_each_class_stays_and_odd_rows(spark):
    docs = samples.odd_table(spark)
    rows = docs.collect()
    got = nd.near_duplicates(docs)
    assert got.count() == len(rows)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.text or "" for r in rows})
    assert {r.text or "" for r in kept.collect()} >= {"", "a", "w" * 5000}
    assert nd.near_duplicates(docs.limit(0)).count() == 0 and nd.drop_near_duplicates(docs.limit(0)).count() == 0
