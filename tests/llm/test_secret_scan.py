"""All credentials here are made up for the test."""

import hashlib
import random
import string

import numpy as np

from aerocast.llm import secret_scan as ss
from tests.llm import samples


HEX, KEY, VALUE = "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_.=-"


def run(text, at, chars):
    while at < len(text) and text[at] in chars:
        at += 1
    return at


def assigned(text, at):
    """Start and end of the value assigned to a telling name that begins here, else None."""
    low = "".join(c.lower() if c in string.ascii_uppercase else c for c in text[at:at + 8])
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        if low.startswith(name):
            i = at + len(name)
            i = run(text, i + (text[i:i + 1] in ("'", '"')), " ")
            if text[i:i + 1] in (":", "="):
                i = run(text, i + 1, " ")
                i += text[i:i + 1] in ("'", '"')
                end = run(text, i, VALUE)
                return (i, end) if end > i else None


def plain_scan(text):
    """The fixed patterns, character by character."""
    found, free = [], [0, 0, 0]
    for at in range(len(text)):
        value = assigned(text, at) if at >= free[0] else None
        if value:
            free[0] = value[1]
            found += [(at, "assign", value[1])] * (value[1] - value[0] >= 6)
        end = run(text, at + 4, KEY)
        if at >= free[1] and text.startswith("AKIA", at) and end > at + 4:
            free[1] = end
            found += [(at, "access", end)] * (end - at >= 20)
        if at >= free[2] and text[at] in HEX:
            free[2] = run(text, at, HEX)
            found += [(at, "hex", free[2])] * (free[2] - at >= 24)
    return sorted(found, key=lambda f: (f[0], ss.KINDS.index(f[1])))


def test_fixed_patterns():
    spans = lambda t: [(ss.KINDS[k], t[s:e]) for s, k, e in ss.base_spans(t)]
    assert spans('x Password = "abcdef1" y') == [("assign", 'Password = "abcdef1')]
    assert spans("token: short secret: token = abcdefg") == []
    assert spans("API_KEY=secret=abcdef") == [("assign", "API_KEY=secret=abcdef")]
    assert spans("\u017fecret=abcdefg to\u212aen=abcdefg") == []  # letters that only match without regard to ASCII
    assert spans("éAKIA" + "Z9" * 8) == [("access", "AKIA" + "Z9" * 8)]
    assert spans("zz" + "0a" * 12 + "g" + "0a" * 11) == [("hex", "0a" * 12)]


def test_every_row_is_read_that_holds_a_finding(spark):
    rng = random.Random(4)
    parts = ["token='abc123'", "AKIA" + "Q" * 16, "abcdef" * 4, "0123456789" * 3, "AKIA" + "7" * 15, "fade" * 5, "Passwd :x-y-z-1", "ß" * 30]
    texts = [*samples.ODD_TEXTS]
    for _ in range(120):
        w = samples.words(rng, rng.randint(0, 30))
        for p in rng.sample(parts, rng.randint(0, 2)):
            w.insert(rng.randint(0, len(w)), p)
        texts.append(rng.choice([" ", "", "\n", "-"]).join(w))
    got = ss.find_secrets(samples.table(spark, list(enumerate(texts)))).collect()
    for r in got:
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind != "learned"] == plain_scan(texts[r.doc_id] or "")
    docs = samples.odd_table(spark)
    assert ss.find_secrets(docs).count() == docs.count() and ss.find_secrets(docs.limit(0)).count() == 0


def test_columns_of_the_report(spark, scratch):
    key = "qwkzjxvbnpltrhgmcdsfwyqkxz"
    texts = ["token=abcdef " + "0a" * 12, None, "no secret", f"é {key}", "secret: AKIA" + "Q7" * 8]
    samples.table(spark, list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in ss.document_secrets(spark, scratch).orderBy("doc_id").collect()]
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert got == [(0, 1, 0, 1, digest("assign:0:12,hex:13:37"), "assign:0:12,hex:13:37"), (1, 0, 0, 0, digest(""), ""),
                   (2, 0, 0, 0, digest(""), ""), (3, 0, 0, 0, digest(""), "learned:2:28"),
                   (4, 1, 1, 0, digest("assign:0:28,access:8:28"), "assign:0:28,access:8:28")]


def learned(text):
    network = ss.trained_network()
    chance = lambda start, end: network.chance(np.stack(list(ss.windows(text, start, end)))).max()
    return [text[s:e] for s, e in ss.candidates(text, ss.base_spans(text)) if chance(s, e) >= network.threshold]


def test_keys_without_digits_are_found_and_long_names_are_not():
    for key in ("qwkzjxvbnpltrhgmcdsfwyqkxz", "XKQZWVJPLMNTRBDGHFSKQWZX", "kQzXwVjPbTnRdGhFsLmKqWzX"):
        assert learned(f"the key is {key}, keep it") == [key]
    for name in ("HTTP2ServerConnectionFactoryBean", "release-notes-2.7.18-sources.tar.gz", "978-3-16-148410-0", "internationalization",
                 "Donaudampfschifffahrtsgesellschaft", "org.example.reports.MonthlySummaryWriter", "=" * 40):
        assert learned(f"see {name} for more") == []


def test_windows_hold_the_text_on_both_sides():
    text = "ab " + "k" * (ss.STRETCH + 2) + " yz"
    first, second = (w.tolist() for w in ss.windows(text, 3, len(text) - 3))
    codes = lambda t: [ord(c) for c in t]
    assert first == [0] * (ss.BEFORE - 3) + codes("ab " + "k" * (ss.STRETCH + 2) + " yz") + [0] * (ss.AFTER - 5)
    assert second == codes("k" * (ss.BEFORE + 2)) + [0] * (ss.STRETCH - 2) + codes(" yz") + [0] * (ss.AFTER - 3)


def test_network_on_unseen_findings():
    network = ss.trained_network()
    found = ss.labelled_findings(1500, seed=99)
    chance = np.array([max(network.chance(np.stack(list(ss.windows(t, s, e))))) for t, s, e, _ in found])
    labels = np.array([f[3] for f in found])
    hit = chance >= network.threshold
    assert hit[labels == 1].mean() >= 0.93 and hit[labels == 0].mean() <= 0.05
