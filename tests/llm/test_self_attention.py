import copy
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from aerocast.llm import self_attention as sa
from tests.llm import samples


def test_counts_and_base_score_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(sa, "COMMON_WORDS", 30)
    monkeypatch.setattr(sa, "STEPS", 20)
    rng = random.Random(3)
    texts = [*samples.ODD_TEXTS, *[samples.prose(rng, rng.randint(0, 80)) for _ in range(60)]]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = sum(count.values())
    got = sa.score_texts(samples.table(spark, list(enumerate(texts)), extra=True), sa.read_subwords()).collect()
    assert len(got) == len(texts)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(count[w] > 0 for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_windows_score_each_subword_once_with_a_distribution():
    rng = random.Random(4)
    starts = np.arange(1000) % 3 == 0
    texts = [[rng.randrange(40) for _ in range(n)] for n in (1, 23, 24, 25, 100)]
    model = sa.Attention(texts, starts)
    first, begin = model.windows(np.array([len(t) for t in texts]))
    assert len(first) == 1 + 1 + 1 + 2 + 5 and begin[-1] == 73
    alone, _ = model.score(np.array(texts[4]), np.array([100]))
    together, _ = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert np.allclose(alone, together[73:], atol=1e-4)
    ends = [model.score(np.array([5, 7, i]), np.array([3]))[0][2] for i in range(1000)]
    assert math.isclose(np.exp(np.array(ends, float)).sum(), 1, rel_tol=1e-3)


def test_attention_learns_what_the_last_subword_cannot_tell():
    """Each subword repeats the one two places before."""
    rng = random.Random(5)
    texts = [[rng.randrange(30), rng.randrange(30)] * 40 for _ in range(300)]
    model = sa.Attention(texts[:250], np.ones(1000, bool))
    chance, _ = model.score(np.concatenate(texts[250:]), np.full(50, 80))
    assert chance.reshape(50, 80)[:, 4:].mean() > -2.0 > -math.log(30)


def test_frequencies_come_from_all_texts_and_more_texts_fit_the_weights(spark, monkeypatch):
    monkeypatch.setattr(sa, "STEPS", 20)
    monkeypatch.setattr(sa, "SAMPLE_DOCS", 5)
    rng = random.Random(8)
    texts, subwords = [samples.prose(rng, 200) for _ in range(60)], sa.read_subwords()
    split = sa.Subwords(subwords)
    ids = [split.of_text(t.encode())[0] for t in texts]
    docs = samples.table(spark, list(enumerate(texts))).repartition(3)
    fitted, stages, fit = [], [], sa._fitted

    def watched(texts, *rest):
        fitted.append(texts.count())
        model = fit(texts, *rest)
        stages.append(copy.copy(model))
        return model

    monkeypatch.setattr(sa, "_fitted", watched)
    model, whole = sa.fit_attention(docs, len(texts), subwords), sa.Attention(ids, split.starts_word)
    assert (model.class_of == whole.class_of).all() and np.allclose(model.in_class, whole.in_class)
    assert len(fitted) == 2 and sum(fitted) == len(texts)  # each text fits the weights
    chance = [m.score(np.concatenate(ids), np.array([len(t) for t in ids]))[0].mean() for m in (stages[0], model)]
    assert chance[0] < chance[1]


def log_chance(model, ids):
    """Log probability of a text's classes, by a plain loop over its subwords."""
    size, w = sa.SIZE, {k: v.astype(float) for k, v in model.weights.items()}
    classes, total = [sa.CLASSES, *model.class_of[ids]], 0
    for t, own in enumerate(classes[1:]):
        seen = range(max(0, t // sa.SCORED * sa.SCORED - sa.CONTEXT), t + 1)
        query, keys = w["seen"][classes[t], :size], w["seen"][[classes[i] for i in seen]]
        weight = np.exp(keys[:, size:2 * size] @ query + w["distance"][[t - i for i in seen]])
        mixed = weight @ keys[:, 2 * size:] / weight.sum()
        alone = model.after[classes[t] * sa.GROUPS + own // sa.GROUP].astype(float)
        for logit, right in ((alone[:sa.GROUPS] + mixed @ w["to_group"], own // sa.GROUP),
                             (alone[sa.GROUPS:] + mixed @ w["out"][own // sa.GROUP], own % sa.GROUP)):
            total += logit[right] - np.log(np.exp(logit).sum())
    return total


def test_scores_and_gradient_match_a_plain_loop(monkeypatch):
    monkeypatch.setattr(sa, "STEPS", 20)
    rng = random.Random(9)
    texts = [np.array([rng.randrange(300) for _ in range(n)]) for n in (60, 1, 24, 33)]
    model = sa.Attention(texts, np.arange(1000) % 3 == 0)
    ids, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    chance, _ = model.score(ids, lengths)
    ends = np.cumsum(lengths)
    for text, got in zip(texts, np.split(chance - model.in_class[ids], ends[:-1])):
        assert math.isclose(got.sum(), log_chance(model, text), rel_tol=1e-4)
    (first, begin), tables, (_, back) = model.windows(lengths), model._tables(), model._flat()
    found = model._forward(tables, model._stream(model.class_of[ids]), first, begin, ends[np.searchsorted(ends, first, "right")])
    model._gradient(found, tables[-1], back)
    for name, slope in back.items():
        for at in np.argsort(-abs(slope.reshape(-1)))[:5]:
            sides = []
            for step in (0.01, -0.01):
                moved = copy.copy(model)
                moved.weights = {k: v.astype(float) for k, v in model.weights.items()}
                moved.weights[name].reshape(-1)[at] += step
                sides.append(sum(log_chance(moved, t) for t in texts))
            assert math.isclose(slope.reshape(-1)[at], (sides[1] - sides[0]) / 0.02, rel_tol=0.01, abs_tol=0.01)


def test_fitting_needs_no_texts_once_they_are_split(spark, monkeypatch):
    monkeypatch.setattr(sa, "STEPS", 20)
    rng, subwords = random.Random(10), sa.read_subwords()
    docs = samples.table(spark, [(i, samples.prose(rng, 50)) for i in range(20)])
    split = sa.split_texts(docs, subwords)
    kept = spark.createDataFrame([(r.doc_id, "", r.subwords) for r in split.collect()], split.select("doc_id", "text", "subwords").schema)
    whole, again = sa.fit_attention(docs, 20, subwords), sa.fit_attention(kept, 20, subwords)
    assert (whole.class_of == again.class_of).all() and np.allclose(whole.after, again.after)


def test_odd_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(sa, "STEPS", 20)
    docs = samples.odd_table(spark)
    assert sa.score_texts(docs, sa.read_subwords()).count() == docs.count()
    assert sa.score_texts(docs.limit(0), sa.read_subwords()).count() == 0
