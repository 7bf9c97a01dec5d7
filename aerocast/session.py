"""Spark session settings and the shared folder for snapshots and checkpoints."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile
import uuid
import zoneinfo

from pyspark.sql import SparkSession

# Settings every job assumes: UTC days, adaptive execution, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "aerocast", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is for local runs; without it the one that ``spark-submit`` names
    holds, or else Spark's default.  ``shuffle_partitions`` is for local runs; on a cluster leave it unset and
    let the cluster's setting and adaptive coalescing size the shuffles.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def require_utc(spark: SparkSession) -> None:
    """Fail fast unless the session computes days and hours in UTC.

    Days, hours and buckets in every job are UTC calendar units, and Spark
    derives them in the session time zone, so another zone would shift them.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    if not _is_utc(zone):
        raise ValueError(f"set spark.sql.session.timeZone to UTC (it is {zone!r}); days are UTC days")


def _is_utc(zone: str) -> bool:
    """True for any spelling of a fixed zero offset (UTC, Etc/UTC, GMT, Z, +00:00, ...)."""
    if re.fullmatch(r"(UTC|GMT|UT)?[+-]?0{1,2}(:?00)?|Z|UTC|GMT|UT", zone):
        return True
    try:
        tz = zoneinfo.ZoneInfo(zone)
    except (zoneinfo.ZoneInfoNotFoundError, ValueError):
        return False
    probes = [dt.datetime(year, month, 1) for year in (1990, 2024) for month in (1, 7)]
    return all(tz.utcoffset(p) == dt.timedelta(0) for p in probes)


def _configured_shared_dir(spark: SparkSession) -> str | None:
    """The base folder named by ``spark.checkpoint.dir``, if the session sets one."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, snapshots and run markers.

    It is read from ``spark.checkpoint.dir`` and registered once as the
    checkpoint directory.  Only a local-mode session without that setting
    gets a fresh folder of its own; on a cluster the setting is required
    because executors must all see the same folder.
    """
    configured = _configured_shared_dir(spark)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="aerocast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


#: Raise this when a run-once job changes what it keeps, so that older state is not used.
STATE_VERSION = 1


def state_key(data_dir: str, *settings: object) -> str:
    """Name of what a job keeps about one data folder: the same on every run until ``STATE_VERSION`` changes."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1("|".join(map(str, (STATE_VERSION, place.rstrip("/"), *settings))).encode()).hexdigest()[:12]
