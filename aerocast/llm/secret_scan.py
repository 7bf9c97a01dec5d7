"""Find secrets in texts: fixed patterns, and a small convolutional network for the rest.

The patterns find values assigned to telling names, access keys and long
hexadecimal strings.  Every other long string of the characters that keys are made
of is a candidate; the network reads its characters and those before and after it.
It is trained on made-up labelled findings, and its threshold is set on held-out ones
so that at least ``MIN_RECALL`` of the secrets are found.
"""

from __future__ import annotations

import base64
import random
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.llm import text as tx
from aerocast.sources.tables import read_table

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "learned")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
MIN_RECALL = 0.95
#: Characters that the network sees before a stretch of the candidate, of it, and after it.
BEFORE, STRETCH, AFTER = 32, 48, 16
WIDTH, FILTERS, CHARS = 5, 32, 128
#: Where the filters start whose largest responses count: before the stretch, in it, and from its end on.
PARTS = ((0, BEFORE), (BEFORE, BEFORE + STRETCH - WIDTH + 1), (BEFORE + STRETCH - WIDTH + 1, BEFORE + STRETCH + AFTER - WIDTH + 1))
#: Made-up findings to learn from; a third of them is held out for the threshold.
EXAMPLES = 6000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the fixed patterns find, in order; leftmost matches that do not overlap within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long strings of key characters that no known span overlaps."""
    return [m.span() for m in CANDIDATE.finditer(text)
            if not any(start < m.end() and m.start() < end for start, _, end in known)]


def windows(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """Character codes of each stretch of a candidate, of the text before it and of that after it.

    A shorter stretch is filled up with zeros.  Characters beyond ASCII share one code.
    """
    for at in range(start, end, STRETCH):
        to = min(at + STRETCH, end)
        out = np.zeros(BEFORE + STRETCH + AFTER, np.int64)
        low, high = max(0, at - BEFORE), min(len(text), to + AFTER)
        codes = np.minimum(np.frombuffer(text[low:high].encode("utf-32-le", "surrogatepass"), np.uint32), CHARS - 1)
        out[low - at + BEFORE:to - at + BEFORE] = codes[:to - low]
        out[BEFORE + STRETCH:BEFORE + STRETCH + high - to] = codes[to - low:]
        yield out


class Network:
    """One convolution over characters, the largest response of each filter before, in and after the candidate, one output."""

    def __init__(self, rng: np.random.Generator):
        self.filters = rng.normal(0, 0.1, (WIDTH, CHARS, FILTERS)).astype(np.float32)
        self.out = rng.normal(0, 0.1, len(PARTS) * FILTERS).astype(np.float32)
        self.bias, self.scale, self.shift, self.threshold = np.float32(0), 1.0, 0.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = codes.shape[1] - WIDTH + 1
        response = sum(self.filters[k][codes[:, k:k + n]] for k in range(WIDTH))
        best = np.concatenate([response[:, low:high].argmax(1) + low for low, high in PARTS], 1)
        filters = np.tile(np.arange(FILTERS), len(PARTS))
        return np.maximum(response[np.arange(len(codes))[:, None], best, filters], 0), best

    def logit(self, codes: np.ndarray) -> np.ndarray:
        return self._forward(codes)[0] @ self.out + self.bias

    def chance(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability of a secret."""
        return 1 / (1 + np.exp(-(self.scale * self.logit(codes) + self.shift)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 12, rate: float = 0.05) -> None:
        filters = np.tile(np.arange(FILTERS), len(PARTS))
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(codes)), len(codes) // 32):
                pooled, best = self._forward(codes[batch])
                error = 1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels[batch]
                back = np.where(pooled > 0, error[:, None] * self.out, 0).astype(np.float32)
                self.out -= rate * (error @ pooled / len(batch)).astype(np.float32)
                self.bias -= np.float32(rate * error.mean())
                for k in range(WIDTH):
                    np.add.at(self.filters[k], (codes[batch[:, None], best + k], filters), -rate * back)

    def calibrate(self, found: list[tuple[str, int, int, int]], recall: float) -> None:
        """Scale the output to probabilities on held-out findings and set the threshold for the recall."""
        logit = np.array([self.logit(np.stack(list(windows(*f[:3])))).max() for f in found])
        labels = np.array([f[3] for f in found])
        for _ in range(500):
            error = 1 / (1 + np.exp(-(self.scale * logit + self.shift))) - labels
            self.scale -= 0.1 * float((error * logit).mean()) / (1 + float(logit.var()))
            self.shift -= 0.1 * float(error.mean())
        secrets = np.sort(1 / (1 + np.exp(-(self.scale * logit[labels == 1] + self.shift))))
        self.threshold = min(0.5, float(secrets[int((1 - recall) * len(secrets))]))


def _word(rng: random.Random) -> str:
    """A made-up word that can be spoken: consonants and vowels take turns."""
    onsets = "b br c ch d dr f fl g gr h j k l m n p pl qu r s sch sh st str t th tr v w z".split()
    vowels = "a a e e e i i o o u ai au ea ei ie io oo ou y".split()
    codas = ["", "", "", *"b ck ct d g l ld ll m n nd ng nt p r rd rt s ss st t ter tion x".split()]
    return "".join(rng.choice(onsets) + rng.choice(vowels) + rng.choice(codas) for _ in range(rng.choice((1, 1, 2, 2, 3))))


def labelled_findings(n: int, seed: int = 7) -> list[tuple[str, int, int, int]]:
    """Made-up ``text, start, end, is_secret``: random keys, and long words, code names, files, links and numbers that only look alike."""
    rng = random.Random(seed)
    word = lambda: _word(rng)
    some = lambda chars, low, high: "".join(rng.choices(chars, k=rng.randint(low, high)))
    join = lambda sep, low, high, make=word: sep.join(make() for _ in range(rng.randint(low, high)))
    mixed, upper, lower, digits = string.ascii_letters + string.digits, string.ascii_uppercase, string.ascii_lowercase, string.digits
    part = lambda: rng.choice([word().capitalize()] * 6 + [some(upper, 2, 4), word().capitalize() + some(digits, 1, 2), some(upper, 2, 4) + some(digits, 1, 1)])
    version = lambda: join(".", 2, 4, lambda: some(digits, 1, 2))
    ending = lambda: rng.choice(["com", "org", "net", "html", "zip", "tar.gz", "txt", "jar", "pdf", "py", "x86_64.rpm", "amd64.deb"])
    secret = [lambda: some(mixed, 20, 64), lambda: base64.b64encode(rng.randbytes(rng.randint(16, 48))).decode(),
              lambda: rng.choice(["ghp_", "sk-", "xoxb-", "pk_live_", "glpat-"]) + some(mixed, 18, 40),
              lambda: join(".", 3, 3, lambda: some(mixed + "-_", 18, 40)), lambda: some(digits + "ABCDEF", 24, 40),
              lambda: some(lower, 24, 40), lambda: some(upper, 24, 40), lambda: some(string.ascii_letters, 20, 40),
              lambda: some(lower + digits, 20, 40), lambda: some(upper + digits, 20, 40)]
    harmless = [lambda: f"{word()}{rng.choice(['', some(digits, 1, 2)])}.{word()}.{ending()}" + f"/{word()}" * rng.randint(0, 3),
                lambda: f"{join('-', 1, 4)}-{version()}{rng.choice(['', '-' + word(), '.Final', '-SNAPSHOT', '-rc1'])}.{ending()}",
                lambda: join("_", 2, 5) + rng.choice(["", "_" + some(digits, 1, 4)]), lambda: join("-", 2, 6),
                lambda: f"20{some(digits, 2, 2)}-{some(digits, 2, 2)}-{some(digits, 2, 2)}{rng.choice(['T', '-', '_', '/'])}{rng.choice([word(), some(digits, 4, 6)])}",
                lambda: join("", 2, 5), lambda: join("", 2, 5).capitalize(), lambda: join("", 2, 5).upper(), lambda: join("_", 2, 5).upper(),
                lambda: join("", 2, 6, part), lambda: word() + join("", 2, 5, part), lambda: join(".", 2, 5) + "." + join("", 1, 4, part),
                lambda: rng.choice(["", "", "/"]) + join("/", 2, 6) + rng.choice(["", "." + ending()]),
                lambda: rng.choice(["", "", "ISBN-", "ISSN.", "tel."]) + join(rng.choice("-.-/"), 3, 6, lambda: some(digits, 1, 5)),
                lambda: some(digits, 16, 22), lambda: rng.choice("=-_.+/") * rng.randint(16, 80), lambda: word() + "." * rng.randint(10, 60),
                lambda: rng.choice(lower + upper + digits) * rng.randint(16, 60), lambda: rng.choice(["ha", "na", "xo", "=-", "-+"]) * rng.randint(8, 30)]
    out = []
    while len(out) < n:
        label = len(out) % 2
        found = rng.choice(secret if label else harmless)()
        before = " ".join(word() for _ in range(rng.randint(0, 8))) + rng.choice([" ", ' "', ": ", "\n", " ("])
        text = before + found + rng.choice([" ", '" ', "\n", ") ", ", "]) + " ".join(word() for _ in range(rng.randint(0, 5)))
        if CANDIDATE.fullmatch(found):
            out.append((text, len(before), len(before) + len(found), label))
    return out


@cache
def trained_network(examples: int = EXAMPLES, recall: float = MIN_RECALL) -> Network:
    rng = np.random.default_rng(3)
    found = labelled_findings(examples)
    cut = len(found) * 2 // 3
    codes = np.stack([next(windows(text, start, end)) for text, start, end, _ in found[:cut]])
    network = Network(rng)
    network.fit(codes, np.array([f[3] for f in found[:cut]], np.float32), rng)
    network.calibrate(found[cut:], recall)
    return network


def _worth_reading(piece: tx.Piece) -> np.ndarray:
    """Rows that may hold any finding: a telling name, or a long string of key characters."""
    data = piece.data
    allowed = np.zeros(256, bool)
    allowed[list((string.ascii_letters + string.digits + "+/_=.-").encode())] = True
    edge = np.zeros(len(data) + 1, bool)
    edge[piece.offsets] = True
    inside = np.append(allowed[data], False)
    before = np.append(False, allowed[data])
    starts, ends = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    long = ends - starts >= 16
    wanted = np.zeros(piece.rows + 1, bool)
    wanted[np.searchsorted(piece.offsets, starts[long], "right") - 1] = True
    lowered = data.tobytes().lower()
    for name in NAMES:
        at = lowered.find(name)
        while at >= 0:
            wanted[np.searchsorted(piece.offsets, at, "right") - 1] = True
            at = lowered.find(name, at + 1)
    return wanted[:-1]


def find_secrets(docs: DataFrame, network: Network | None = None) -> DataFrame:
    """``doc_id, spans`` of each row; a span has ``kind, start, end`` in characters, ordered by start, then kind.

    Null text is empty.  Repeated rows and null ids are returned as they are; other
    columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network or trained_network())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in rows:
            texts, found, open_, codes = batch.column("text"), [[] for _ in range(len(batch))], [], []
            for piece in tx.pieces(texts):
                for row in (np.flatnonzero(_worth_reading(piece)) + piece.first).tolist():
                    text = texts[row].as_py()
                    found[row] = base_spans(text)
                    for start, end in candidates(text, found[row]):
                        for window in windows(text, start, end):
                            open_.append((row, start, end))
                            codes.append(window)
            for low in range(0, len(codes), 512):
                chance = net.chance(np.stack(codes[low:low + 512]))
                for row, start, end in dict.fromkeys(open_[low + i] for i in np.flatnonzero(chance >= net.threshold)):
                    if (start, 3, end) not in found[row]:
                        found[row].append((start, 3, end))
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
