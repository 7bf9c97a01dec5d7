import hashlib
import random
import re

import pytest

from aerocast.llm import decontamination
from tests.llm import samples

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def normal(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def brute(text, items):
    words, hit, found = normal(text), set(), set()
    for item, passage in items:
        p = normal(passage)
        size = min(13, len(p))
        windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("max_set", [50_000, 40])
def test_hits_match_brute_force(spark, monkeypatch, max_set):
    monkeypatch.setattr(decontamination, "MAX_SET", max_set)
    rng = random.Random(4)
    items = [(i, samples.prose(rng, rng.randint(14, 40))) for i in range(8)] + [(8, "Short É item"), (9, "Σένα"), (10, None), (11, "..")]
    texts = [*samples.ODD_TEXTS, "a SHORT É--item here", "a short é item", "σένα Σένα", "ΣΈΝΑ"]
    for _ in range(40):
        w = samples.words(rng, rng.randint(0, 300))
        p = normal(rng.choice(items)[1])
        start = rng.randint(0, max(0, len(p) - 5))
        w[len(w) // 2:len(w) // 2] = p[start:start + rng.randint(5, 40)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(w))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(samples.table(spark, list(enumerate(texts))), bench).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute(texts[r.doc_id], items), texts[r.doc_id]


def test_columns_of_the_report(spark, scratch):
    rng = random.Random(6)
    items = [(10, samples.prose(rng, 20)), (9, samples.prose(rng, 20))]
    texts = [f"{items[0][1]} {items[1][1]}", "nothing here", None]
    samples.table(spark, list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = [tuple(r) for r in decontamination.benchmark_leaks(spark, scratch).orderBy("doc_id").collect()]
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    n = len(normal(texts[0]))
    assert got == [(0, n, n, 2, digest("10,9"), True), (1, 2, 0, 0, digest(""), False), (2, 0, 0, 0, digest(""), False)]


def test_contaminated_documents_go_and_odd_rows_stay(spark):
    docs = samples.odd_table(spark)
    passage = samples.prose(random.Random(9), 30)
    bench = spark.createDataFrame([(1, passage), (None, "w x"), (2, None)], "item_id long, text string")
    leaked = samples.table(spark, [(77, f"Before. {passage} After.")], extra=True)
    left = decontamination.remove_contaminated(docs.union(leaked), bench)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.remove_contaminated(docs.limit(0), bench).count() == 0
