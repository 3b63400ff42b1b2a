"""Exactly-once keyed tables fed by streaming micro-batches.

Structured Streaming replays a micro-batch after a failure, so a
``foreachBatch`` sink sees each batch at least once. ``ChangelogTable`` makes
the effect exactly once: each batch's changed rows are appended under a fresh
attempt folder and become visible only when a commit row for that batch id is
logged; a replayed batch whose id is already committed is skipped, and an
attempt cut short before its commit is never read. The current table is the
latest committed row per key.

``compact`` bounds what a reader scans: it writes the current table as a base
tagged with the last committed batch id; readers then take the newest
complete base plus only the changes committed after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.store import run_timestamp
from shoplens.sources.tables import read_if_exists

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("_batch", T.LongType()),
        T.StructField("_attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class ChangelogTable:
    """A keyed table maintained from update-mode micro-batches."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType,
                 compact_every: int | None = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def data_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def base_path(self) -> str:
        return f"{self.root}/bases"

    @property
    def base_log(self) -> str:
        return f"{self.root}/_bases"

    def _commits(self) -> DataFrame:
        commits = read_if_exists(self.spark, self.commit_path, COMMIT_SCHEMA)
        return commits if commits is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def is_committed(self, batch_id: int) -> bool:
        return not self._commits().filter(F.col("_batch") == batch_id).isEmpty()

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's changed rows, then commit the batch id."""
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        rows = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.withColumns({"_batch": F.lit(batch_id).cast("bigint"), "_attempt": F.lit(attempt)}).write.mode(
            "append"
        ).partitionBy("_batch", "_attempt").parquet(self.data_path)
        commit = self.spark.createDataFrame([(batch_id, attempt, run_timestamp())], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commit_path)
        if self.compact_every:
            base = self._latest_base()
            if batch_id + 1 - (base[0] + 1 if base else 0) >= self.compact_every:
                self.compact()

    def committed_changes(self, after: int = -1) -> DataFrame:
        """Committed change rows of the batches after ``after``, with their batch id.

        Attempts are partitions, so files of uncommitted ones are never opened.
        """
        tagged = T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType()), T.StructField("_attempt", T.StringType())])
        data = read_if_exists(self.spark, self.data_path, tagged)
        if data is None:
            return self.spark.createDataFrame([], tagged).drop("_attempt")
        first = self._commits().filter(F.col("_batch") > after).groupBy("_batch")
        attempts = [r[1] for r in first.agg(F.min_by("_attempt", "committed_at")).collect()]  # one per batch
        return data.filter(F.col("_attempt").isin(attempts)).drop("_attempt")

    def _latest_base(self) -> tuple[int, str] | None:
        log = read_if_exists(self.spark, self.base_log, COMMIT_SCHEMA)
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("_batch", "_attempt"), "_batch").alias("b")).first()
        return (row["b"]["_batch"], row["b"]["_attempt"]) if row and row["b"] else None

    def snapshot(self) -> DataFrame:
        """The current table: for each key, its row from the latest batch."""
        base = self._latest_base()
        changes = self.committed_changes(after=base[0] if base else -1)
        if base is not None:
            batch, attempt = base
            base_rows = self.spark.read.parquet(f"{self.base_path}/{attempt}").withColumn(
                "_batch", F.lit(batch).cast("bigint"))
            changes = base_rows.unionByName(changes, allowMissingColumns=True)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "_batch").alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in values])

    def compact(self) -> int | None:
        """Write the current table as a base at the last committed batch.

        Returns that batch id (None when nothing is committed yet). Change
        rows up to it are no longer read; they stay on disk.
        """
        last = self._commits().agg(F.max("_batch")).first()[0]
        if last is None:
            return None
        attempt = uuid.uuid4().hex
        self.snapshot().write.mode("errorifexists").parquet(f"{self.base_path}/{attempt}")
        marker = self.spark.createDataFrame([(last, attempt, run_timestamp())], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self.base_log)
        return last


def run_available(stream: DataFrame, sink: ChangelogTable, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now through ``sink``, then stop.

    The checkpoint holds the source offsets and the aggregation state, so a
    later call with the same checkpoint resumes where this one stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
