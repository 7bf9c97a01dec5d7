import random
import re

from pyspark.sql import functions as F

from aerocast.llm import source_mix
from tests.llm import samples


def expected_targets(sizes):
    """Share all words by weight, reshare what exceeds a cap, until nothing does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_sources_reach_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(samples.words(rng, rng.randint(0, 40))), rng.choice(["a", "B", "é", "𝔘", "zz", None, "zz", "zz"]))
            for i in range(3000)]
    rows += [(5000 + i, "one two", "tiny") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    target = expected_targets(sizes)
    for source, total in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == total and abs(r.target - target[source]) < 1e-6 * max(1, total) for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - target[source]) <= 40
        assert max(r.copies for r in own) <= 3 and max(r.copies for r in own) - min(r.copies for r in own) <= 1
    again = source_mix.mix_sources(docs.repartition(7)).select("row.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}


def test_quality_raises_the_chance_to_be_drawn(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(
        F.col("id") % 2 == 0, F.lit("a plain text")).otherwise(F.lit("## <> ||")).alias("text"))
    other = docs.withColumn("source", F.lit("t"))
    got = source_mix.mix_sources(docs.union(other)).where("row.source = 't' and copies > 0").groupBy("row.text").count().collect()
    taken = {r.text: r["count"] for r in got}
    assert taken["a plain text"] > 1.5 * taken["## <> ||"]


def test_odd_rows_and_empty_tables(spark):
    docs = samples.odd_table(spark)
    assert source_mix.mix_sources(docs).count() == docs.count()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert source_mix.mix_sources(docs.where("text is null")).count() == 2
