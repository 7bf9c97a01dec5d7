"""Series delivered as CSV files; contents are made up for the tests."""

import os

from aerocast.plans import forecast, jobs
from aerocast.plans.common import load_daily
from aerocast.schemas import CSV_HEADER

REST = ",".join(CSV_HEADER[4:])
FILES = {
    "a.csv": f"site,date,PM2.5,AOD_055,{REST}\nA,2024-01-01,1.5,300,,,,,,\nA,2024-01-02,NaN,,1,2,3,4,5,6\nA,31/02/2024,9,9,,,,,,\n",
    "b b+[1].csv": f'note,AOD_055,date,{REST},pm25,site\n"x, y",310,01/03/2024,,,,,,,2.5,A\n,320,2024-01-01,,,,,,,0.5,A\n',
    "c.csv": '﻿date,site\n2024-01-01," padded, ""quoted""\nsite "\n2024-01-01,""\n',
    "empty.csv": "",
}


def deliver(folder, files=FILES):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)


def test_each_value_belongs_to_the_column_of_its_own_header(spark, scratch):
    deliver(f"{scratch}/in")
    got = jobs.import_daily_csv(spark, f"{scratch}/in", output=f"{scratch}/out")
    rows = {(r.site, str(r.date)): (r.pm25, r.AOD_055, r.wind_speed_10m) for r in got.collect()}
    assert rows == {
        ("A", "2024-01-01"): (1.5, 320.0, None), ("A", "2024-01-02"): (None, None, 6.0), ("A", "2024-01-03"): (2.5, 310.0, None),
        (' padded, "quoted"\nsite ', "2024-01-01"): (None, None, None), ("", "2024-01-01"): (None, None, None),
    }
    aside = spark.read.parquet(f"{scratch}/out/set_aside").collect()
    assert [(r.site, r.date, r.pm25) for r in aside] == [("A", "31/02/2024", 9.0)]


def test_jobs_run_from_csv_as_from_parquet(spark, root, scratch):
    data = os.path.join(root, "sf0.001")
    series = load_daily(spark, data).orderBy("site", "date")
    jobs.export_daily_csv(spark, data, output=f"{scratch}/daily_history.csv")
    assert load_daily(spark, scratch).exceptAll(series).isEmpty() and load_daily(spark, scratch).count() == series.count()
    expected = forecast.forecast_with_baseline(spark, data).orderBy("site").collect()
    assert forecast.forecast_with_baseline(spark, scratch).orderBy("site").collect() == expected and expected
