import random

from aerocast.llm.token_counts import WORD_START, PieceCounter, count_tokens, read_vocabulary
from tests.llm import samples


def greedy(word, vocabulary):
    """Longest piece first, again and again; a letter that starts no piece costs its bytes."""
    text, count = WORD_START + word, 0
    while text:
        size = next((n for n in range(len(text), 0, -1) if text[:n] in vocabulary), None)
        if size is None:
            text, count = text[1:], count + len(text[0].encode())
        else:
            text, count = text[size:], count + 1
    return count


def test_counts_match_greedy_splitting():
    rng = random.Random(7)
    for _ in range(200):
        vocabulary = {"".join(rng.choices("ab" + WORD_START, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        counter = PieceCounter(vocabulary)
        for _ in range(60):
            word = "".join(rng.choices("abcé", weights=(8, 8, 1, 1), k=rng.randint(0, 12)))
            assert counter.pieces(word) == greedy(word, vocabulary), (word, vocabulary)


def test_scripts_without_spaces_are_counted_letter_by_letter():
    counter = PieceCounter(read_vocabulary())
    assert counter.pieces("龘" * 100) >= 300  # not in the vocabulary: three bytes each
    assert counter.pieces("中文" * 100) >= 100


def test_whole_texts_with_a_public_vocabulary(spark):
    vocabulary = read_vocabulary()
    pieces = set(vocabulary)
    docs = samples.odd_table(spark)
    got = count_tokens(docs, vocabulary).collect()
    texts = [r.text for r in docs.collect()]
    assert len(got) == len(texts)
    for r, text in zip(got, texts):
        words = (text or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(w.decode(), pieces) for w in words))
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
