import random
import re
from collections import Counter

from aerocast.llm.quality_rules import apply_rules, keep_good_documents
from tests.llm import samples

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [*samples.ODD_TEXTS, *[samples.prose(rng, rng.randint(1, 200)) for _ in range(60)]]
    texts += ["\n".join(rng.choices([samples.prose(rng, 7), "a b c d e f g", "", " ", "# | <b>"], k=12)) for _ in range(40)]
    got = apply_rules(samples.table(spark, list(enumerate(texts))).repartition(3)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:7] == brute(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_failed_lines_go_and_clean_texts_stay(spark):
    good = samples.prose(random.Random(2), 80)
    rows = [(1, good), (2, f"Home | News | About | Contact\n{good}\nAll rights reserved."),
            (3, "\n".join(["BUY NOW AT THE BEST PRICES TODAY!!"] * 2 + ["COME AND SEE OUR NEW SHOP IN TOWN!!"] * 3)),
            (4, " ".join(f"{w}%%%" for w in samples.words(random.Random(3), 60)))]
    kept = {r.doc_id: r.text for r in keep_good_documents(samples.table(spark, rows)).collect()}
    assert set(kept) == {1, 2}
    assert kept[1] == good and kept[2].strip() == good


def test_long_lines_may_mention_a_notice(spark):
    article = samples.prose(random.Random(4), 80).replace("\n", " ")
    mentions = f"{article} The new privacy policy tells readers to click here. {samples.prose(random.Random(5), 30)}".replace("\n", " ")
    rows = [(1, mentions), (2, f"{article}\nRead our privacy policy, or click here to log in to your account.")]
    kept = {r.doc_id: r.text.strip() for r in keep_good_documents(samples.table(spark, rows)).collect()}
    assert kept == {1: mentions, 2: article}


def test_odd_rows_and_empty_tables(spark):
    docs = samples.odd_table(spark)
    assert apply_rules(docs).count() == docs.count()
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() > 0
    assert keep_good_documents(docs.limit(0)).count() == 0
    assert apply_rules(docs.limit(0)).count() == 0
