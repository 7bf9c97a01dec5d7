"""The command line runs a job by name and writes its result."""

import os

from aerocast.__main__ import main


def test_cli_writes_job_output(spark, root, scratch):
    out = os.path.join(scratch, "freshness")
    main(["plans.daily.series_freshness", os.path.join(root, "sf0.001"), "--param", "as_of=2025-01-01",
          "--output", out, "--master", "local[2]"])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"site", "last_date", "forecast_date", "yesterday_missing"}
