import random

from aerocast.llm.chat_format import maximal_conversations, render

SCHEMA = "conv_id long, turn long, role string, text string"


def test_only_the_longest_logs_stay(spark):
    """Conversations here are made up for the test."""
    rng = random.Random(8)
    logs = {i: [(rng.choice("ua"), rng.choice(["x", "y", None])) for _ in range(rng.randint(1, 6))] for i in range(300)}
    rows = [(c, n, role, text) for c, turns in logs.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    kept = {r.conv_id for r in maximal_conversations(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()}
    expected = {c for c, t in logs.items() if not any(
        o[:len(t)] == t and (len(o) > len(t) or d < c) for d, o in logs.items() if d != c)}
    assert kept == expected


def test_rendering_and_odd_rows(spark):
    """Conversations here are made up for the test."""
    rows = [(1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", "Hello"), (2, 0, "user", "Hi <|end|>"), (None, 5, None, None), (3, 0, None, "")]
    turns = spark.createDataFrame([r + ("x", "y") for r in rows], SCHEMA + ", n string, last string")
    got = {r.conv_id: (r.n_turns, r.text) for r in render(maximal_conversations(turns)).collect()}
    assert got[1] == (2, "<|user|>\nHi < |end|>\n<|end|>\n<|assistant|>\nHello\n<|end|>\n")
    assert got[None] == (1, "<|unknown|>\n\n<|end|>\n") and set(got) == {1, 3, None}
    assert render(maximal_conversations(turns.limit(0))).count() == 0


def test_nulls_are_values_and_rows_without_id_stand_alone(spark):
    """Conversations here are made up for the test."""
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (2, 1, "assistant", "x"), (3, 0, "", None), (4, 0, None, ""),
            (None, 0, "user", "one"), (None, 1, "user", "two"), (None, 1, "user", "two")]
    kept = maximal_conversations(spark.createDataFrame(rows, SCHEMA))
    assert sorted({r.conv_id for r in kept.collect()} - {None}) == [1, 2, 3, 4]
    assert sorted(r.text for r in render(kept).where("conv_id is null").collect()) == ["<|user|>\none\n<|end|>\n", "<|user|>\ntwo\n<|end|>\n"]
