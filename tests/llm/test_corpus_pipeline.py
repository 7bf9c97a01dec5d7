import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import samples


def test_mix_keeps_columns_with_clashing_names(spark):
    rng = random.Random(8)
    docs = samples.table(spark, [(i, samples.prose(rng, 30)) for i in range(6)], extra=True)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "mix_size", "source_size", "target", "copies"]
    rows = mixed.collect()
    assert rows and all(r["size"] == "x" and r.mix_size == 30 for r in rows)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(9)
    a, b, c, d, own, item = (samples.prose(rng, 180) for _ in range(6))
    notice = "This page was made by the people of Kamitel."
    rows = [(0, a), (1, b), (2, a.replace(" ", " x ", 1)), (3, "# $ % buy"), (4, f"{own}\n{item}"), (5, f"{c}\n{notice}"), (6, f"{d}\n{notice}"), (7, None)]
    docs = samples.table(spark, rows).withColumn("source", F.lit("one"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    got = {r.doc_id: (r.text, r.copies) for r in kept.collect()}
    copy = 0 if 0 in got else 2
    assert got == {copy: (rows[copy][1], 1), 1: (b, 1), 5: (rows[5][1], 1), 6: (d, 1)}
