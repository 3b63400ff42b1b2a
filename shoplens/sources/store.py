"""Versioned feature stores on plain Parquet, with key-based upserts.

A store is a folder of immutable versions plus a commit log::

    <root>/v-<stamp>-<id>/   one complete Parquet table per version
    <root>/_commits/          one log row per committed version

A version becomes visible only when its log row is appended, after its data
is fully written, so readers switch from one complete version to the next at
once and never see a half-written table. Nothing is overwritten in place,
which also means a reader can keep scanning an older version while a new one
is written. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.tables import read_if_exists

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
    ]
)


def run_timestamp() -> dt.datetime:
    """One UTC wall-clock stamp for a whole run, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write once what several later steps read."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_by_key(store: DataFrame, updates: DataFrame, keys: Sequence[str], now: dt.datetime | None) -> DataFrame:
    """Upsert ``updates`` into ``store`` by ``keys``.

    Keys in ``updates`` take every top-level field from it, NULLs and empty
    maps included, and ``last_updated`` becomes ``now``; keys only in the
    store keep their stored row unchanged; nothing is deleted or summed.
    ``updates`` must hold one row per key (a feature build does). Merging the
    same updates twice with the same ``now`` gives the same table.

    Plan: the stored rows whose key is not being updated (an anti join on
    the keys), unioned with the updates. Both sides shuffle on the keys.
    """
    return _in_layout(store, updates, now).unionByName(_others(store, updates, keys))


def _in_layout(store: DataFrame, updates: DataFrame, now: dt.datetime | None) -> DataFrame:
    """``updates`` with the store's columns, stamped with ``now``."""
    fresh = updates if now is None else updates.withColumn("last_updated", F.lit(now).cast("timestamp_ntz"))
    return fresh.select(*[F.col(c).cast(store.schema[c].dataType).alias(c) for c in store.columns])


def _others(store: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not updated."""
    return store.join(updates.select(*keys), list(keys), "left_anti").select(*store.columns)


class VersionedStore:
    """A keyed feature table kept as immutable Parquet versions."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.schema = schema

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.commit_log, COMMIT_SCHEMA)

    def latest_version(self) -> str | None:
        """Name of the newest committed version, or None for an empty store."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()
        return row["v"] if row else None

    def versions(self) -> list[str]:
        """Committed version names, oldest first (one small row per version)."""
        commits = self._commits()
        if commits is None:
            return []
        return [r["version"] for r in commits.orderBy("committed_at", "version").collect()]

    def read(self, version: str | None = None) -> DataFrame:
        """The newest (or the named) committed version of the table."""
        version = version or self.latest_version()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.root}/{version}")

    def read_fields(self, fields: Sequence[str] | None = None, version: str | None = None) -> DataFrame:
        """The table whole, or only the named (possibly dotted, nested) fields.

        Nested schema pruning reads only the selected leaves from Parquet.
        """
        df = self.read(version)
        if not fields:
            return df
        return df.select(*[F.col(f).alias(f.replace(".", "_")) for f in fields])

    def commit(self, df: DataFrame, now: dt.datetime | None = None) -> str:
        """Write ``df`` as a new version, then make it the visible one.

        Rows are sorted by key within each file so Parquet min/max statistics
        let key lookups skip row groups.
        """
        now = now or run_timestamp()
        version = self._new_version(now)
        self._write(df, version)
        self._publish(version, now)
        return version

    def _new_version(self, now: dt.datetime) -> str:
        return f"v-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, version: str, mode: str = "errorifexists") -> None:
        df.sortWithinPartitions(*self.keys).write.mode(mode).parquet(f"{self.root}/{version}")

    def _publish(self, version: str, now: dt.datetime) -> None:
        log_row = self.spark.createDataFrame([(version, run_timestamp(), now)], COMMIT_SCHEMA)
        log_row.coalesce(1).write.mode("append").parquet(self.commit_log)

    def upsert(self, updates: DataFrame, now: dt.datetime, base: DataFrame | None = None) -> str:
        """Merge ``updates`` into the current table (or ``base``) and commit.

        The updates are written first, so that they are built only once: the
        stored rows to keep are then found by the keys as written.
        """
        current = base if base is not None else self.read()
        version = self._new_version(now)
        self._write(_in_layout(current, updates, now), version)
        written = self.spark.read.schema(current.schema).parquet(f"{self.root}/{version}")
        self._write(_others(current, written, self.keys), version, "append")
        self._publish(version, now)
        return version


def stamp(now: dt.datetime) -> Column:
    """The run timestamp as a ``timestamp_ntz`` literal."""
    return F.lit(now).cast("timestamp_ntz")
