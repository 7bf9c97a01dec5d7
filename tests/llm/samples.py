"""Small document tables made up for the tests, odd rows included."""

import random

SYLLABLES = ["ka", "ro", "mi", "tel", "su", "van", "dor", "é", "lin", "ß"]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng, n):
    """Lines of made-up words, each closed by a full stop."""
    out = words(rng, n)
    return "".join(w + (".\n" if i % 9 == 8 else " ") for i, w in enumerate(out)).strip() + "."


#: Texts that tend to break string code: empty, blank, control characters, other scripts, no white space.
ODD_TEXTS = [None, "", " ", "\n\n", "\x00", "a", "ÀÉ ß　x y", "x\r\ny\r\n", "  \x1c z", "𝔘𝔫𝔦 𝕔𝕠𝕕𝕖 " * 3,
             "same line.\nsame line.\nsame line.", "w" * 5000, "one two " * 400]


def table(spark, rows, extra=False):
    """A documents table; with ``extra``, columns whose names clash with ones that operators use."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    full = [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]
    if extra:
        schema += ", row string, k string, verdict string, hash string, size string, n_words string, `a.b c` string"
        full = [r + ("x",) * 7 for r in full]
    return spark.createDataFrame(full, schema)


def odd_table(spark, extra=True):
    """Odd texts, repeated rows, repeated ids and null ids."""
    rng = random.Random(5)
    rows = list(enumerate([*ODD_TEXTS, *[prose(rng, n) for n in (12, 40, 90)]]))
    return table(spark, [*rows, rows[-1], rows[-1], (3, "another text under a used id"), (None, rows[-2][1]), (None, None)],
                 extra)
