import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.llm import simhash as sh
from tests.llm import samples


def plain_fingerprint(spark, text):
    """Bit by bit, with Spark's own hash, which also starts from 42."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    if not runs:
        return 0
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(r,) for r in runs], "t string").select(F.xxhash64("t").alias("h")).collect()]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def brute_components(bits):
    """The smallest index that each fingerprint reaches, by comparing all pairs."""
    root = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def clusters(rng, n, size, flips):
    """Random fingerprints with copies of which up to ``flips`` bits differ."""
    out = []
    for _ in range(n):
        base = rng.getrandbits(64)
        out += [base] + [base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, flips))}) for _ in range(size)]
    rng.shuffle(out)
    return list(dict.fromkeys(out))


def joined(bits, pairs):
    """Components of indexes, given links between fingerprints."""
    at, root = {b: i for i, b in enumerate(bits)}, list(range(len(bits)))
    for a, b in pairs:
        low, high = sorted((root[at[a]], root[at[b]]))
        root = [low if r == high else r for r in root]
    return root


def test_fingerprints_match_a_plain_count_and_long_texts_are_read_in_blocks(spark, monkeypatch):
    rng = random.Random(1)
    texts = [*samples.ODD_TEXTS, "One", "one two THREE", "a b c d", "É A", samples.prose(rng, 300)]
    expected = [plain_fingerprint(spark, t) for t in texts]
    for block in (1 << 22, 1, 50):
        monkeypatch.setattr(sh, "BLOCK_BYTES", block)
        assert [sh.fingerprint((t or "").encode()) for t in texts] == expected


@pytest.mark.parametrize("n, size, flips, leaf", [(150, 3, 5, 8), (3, 150, 6, 8), (1, 500, 5, 16), (400, 0, 1, 8)])
def test_trees_lose_no_link(monkeypatch, n, size, flips, leaf):
    monkeypatch.setattr(sh, "LEAF", leaf)
    bits = clusters(random.Random(n), n, size, flips)
    values, pairs = np.array(bits, np.uint64), []
    for part in sh.PARTS:
        a, b = sh.shard_links(values, values[:0], part)
        pairs += zip(a.tolist(), b.tolist())
    assert joined(bits, pairs) == brute_components(bits)


def test_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(sh, "SHARD", 64)
    bits = clusters(random.Random(7), 120, 4, 5)
    signed = spark.createDataFrame([(b - 2**64 if b >> 63 else b,) for b in bits], "bits long").repartition(3)
    pairs = [(r.a % 2**64, r.b % 2**64) for r in sh.links(signed).collect()]
    assert joined(bits, pairs) == brute_components(bits)


def test_components_of_documents(spark):
    rng = random.Random(2)
    texts = [*samples.ODD_TEXTS]
    for _ in range(8):
        words = samples.words(rng, 400)
        texts += [" ".join(words), "\n".join(words).upper().replace("É", "é"), " ".join(words[:200] + ["new"] + words[201:])]
    got = {r.doc_id: r for r in sh.near_duplicates(samples.table(spark, list(enumerate(texts)))).collect()}
    bits = [sh.fingerprint((t or "").encode()) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    assert [got[i].component_id for i in range(len(texts))] == brute_components(bits)


def test_odd_rows(spark):
    docs = samples.odd_table(spark)
    got = sh.near_duplicates(docs)
    assert got.count() == docs.count()
    blank = {r.component_id for r in got.where("fingerprint = repeat('0', 16)").collect()}
    assert blank == {0}
    assert sh.near_duplicates(docs.limit(0)).count() == 0
