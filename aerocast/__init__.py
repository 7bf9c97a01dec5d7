"""aerocast: air-quality series, feeds and next-day forecasts as Spark jobs.

The package turns landed station, satellite and weather feeds into one
daily row per monitoring site, keeps that series current, derives model
features, trains a boosted-tree forecaster and publishes next-day PM2.5
and AQI forecasts.  Every job is a DataFrame plan over many sites at once.

Layout:

* ``functions``  Column expressions (AQI bands, date parsing, JSON fields).
* ``sources``    Readers and writers of tables, payloads and snapshots.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      End-to-end jobs that read tables from a folder.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
