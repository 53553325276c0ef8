"""Small broker-shaped logs built in tests; their contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from topiclake.schemas import ENVELOPE

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def record(topic: str, offset: int, key, value, partition: int = 0, seconds: int | None = None, headers=None):
    if isinstance(value, (dict, list)):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    ts = T0 + dt.timedelta(seconds=offset if seconds is None else seconds)
    return (key, value, topic, partition, offset, ts, 0, headers)


def log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE)
