import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aerocast.llm import source_divergence as sd
from aerocast.llm import text as tx
from tests.llm import samples

SCHEMA = "doc_id long, text string, lang string, source string"


def terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(rows, min_docs, top):
    """The whole result by counting in dictionaries."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = terms(text)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    kept = {lang: sorted(t for t, n in c.items() if n >= min_docs) for lang, c in docs.items()}
    share = {}
    for lang in docs:
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        for name, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(c[t] for t in kept[lang])
            share[lang, name] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}
    out = set()
    for lang, source in counts:
        p = share[lang, source]
        pairs = [(-sum(abs(p[t] - share[lang, o][t]) for t in p), o.encode(), o) for l, o in counts if l == lang and o != source]
        more = [(share[lang, None][t] - p[t], t.encode(), t) for t in p if counts[lang, source][t] and p[t] > share[lang, None][t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


def corpus(rng, n, sources):
    rows = []
    for i in range(n):
        source = rng.choice(sources)
        words = rng.choices(samples.SYLLABLES, k=3) + samples.words(rng, rng.randint(0, 60)) + [str(source)[:2] or "none"] * rng.randint(0, 3)
        rows.append((i, rng.choice([" ", ", ", "1"]).join(words).title(), rng.choice(["en", "fr", ""]), source))
    return rows


@pytest.mark.parametrize("block, slice_terms", [(256, 1 << 12), (2, 3)])
def test_result_matches_plain_counting(spark, monkeypatch, block, slice_terms):
    monkeypatch.setattr(sd, "BLOCK_SOURCES", block)
    monkeypatch.setattr(sd, "SLICE_TERMS", slice_terms)
    rows = corpus(random.Random(1), 300, ["a", "b", "a:b", "é", None])
    rows += [(900, "12 34", "en", "no terms"), (901, None, None, None), (902, "only source", "de", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in sd.source_divergence(docs, 5, 7).collect()]
    expected = plain(rows, 5, 7)
    assert len(got) == len(set(got)) and set(got) == expected


def test_pointers_sort_like_the_terms():
    rng = random.Random(2)
    long = ["w" * n for n in (7, 8, 9, 63, 64, 65, 200)] + ["w" * 64 + "a", "w" * 64 + "b"]
    words = samples.words(rng, 500) + long * 3
    rng.shuffle(words)
    (piece,) = tx.pieces(pa.array([" ".join(words)]), 1 << 20)
    starts, ends, _ = sd.term_pointers(piece, piece.data)
    order, begins = sd.sorted_runs(piece.data, starts, ends)
    in_order = [piece.data[starts[i]:ends[i]].tobytes().decode() for i in order]
    assert in_order == sorted(words, key=str.encode)
    assert [in_order[i] for i in begins] == sorted(set(words), key=str.encode)


def test_terms_of_odd_texts():
    texts = [*samples.ODD_TEXTS, "İX ßS", "a\x7fb", "Zz{z"]
    for size in (1, 1 << 20):
        got = Counter()
        for piece in tx.pieces(pa.array(texts), size):
            found, group, n, docs = sd.counted(piece, np.arange(piece.rows) + piece.first)
            assert (docs == 1).all()
            got.update(dict(zip(zip(group.tolist(), found), n.tolist())))
        assert got == Counter((i, t) for i, text in enumerate(texts) for t in terms(text))


def test_odd_tables(spark):
    docs = samples.odd_table(spark)
    assert sd.source_divergence(docs).where("part = 'pair'").count() == 6  # three sources of one language
    assert {r.value for r in sd.source_divergence(docs).collect()} == {0}  # no term stands in 30 documents
    assert sd.source_divergence(docs.limit(0)).count() == 0
