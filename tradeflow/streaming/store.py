"""Partial-aggregate stores fed by ``foreachBatch``, with compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.sources import csv as csvio
from tradeflow.sources import versioned


# Input of one micro-batch.  Each has a fixed cost, so a backlog of many files is taken in few, large ones.
BATCH_BYTES = 512 << 20


def trade_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Trade parquet files arriving in ``folder`` (those matching ``glob``) as a stream."""
    return table_stream(spark, folder, csvio.SOURCED_TRADE_SCHEMA, glob, max_bytes_per_trigger)


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of any table arriving in ``folder`` as a stream of the columns in ``schema``.

    A micro-batch takes as many waiting files as fit into ``max_bytes_per_trigger``, one at least.
    """
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", glob).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(folder))


def run_to_end(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q


@dataclass
class PartialStore:
    """A table of partial aggregates, one partition per micro-batch, plus compacted versions.

    ``input_schema`` names the input columns that ``reduce`` needs (see
    :meth:`run`).  ``reduce`` turns a batch of input rows into partial rows; ``merge`` turns
    partial rows into fewer partial rows of the same schema (for example sums
    of sums), so it can be applied any number of times.  Layout:
    ``{uri}/batches/batch=<id>/…`` and ``{uri}/compacted/v=<n>/…``.  A
    compacted version holds the merge of everything up to the batch id in its
    ``upto`` column; reads take the latest one plus the batches after it.
    """

    uri: str
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    input_schema: T.StructType = csvio.SOURCED_TRADE_SCHEMA
    partition_by: Sequence[str] = field(default_factory=tuple)
    compact_every: int | None = None

    @property
    def batches_uri(self) -> str:
        return f"{self.uri.rstrip('/')}/batches"

    @property
    def compacted_uri(self) -> str:
        return f"{self.uri.rstrip('/')}/compacted"

    def schema(self, spark: SparkSession) -> T.StructType:
        """Schema of the partial rows (without the batch column)."""
        return self.reduce(spark.createDataFrame([], self.input_schema)).schema

    def writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``reduce(batch)`` to the batch's own partition.

        Spark replays a failed micro-batch with the same id and input, so the
        replay overwrites the same partition with the same rows.  With
        ``compact_every`` the store is compacted after every that many batches;
        compacting again after a replay gives the same partial rows.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            part = self.reduce(batch).withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch", *self.partition_by).parquet(self.batches_uri))
            if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
                self.compact(batch.sparkSession)
        return write

    def run(self, stream: DataFrame, checkpoint: str,
            write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Take everything available in ``stream`` into the store, by ``write`` if it does more than :meth:`writer`.

        Spark reads every column of a stream before it hands a micro-batch to
        ``foreachBatch``, so the columns that aren't needed are dropped here.
        """
        return run_to_end(stream.select(*self.input_schema.names), write or self.writer(), checkpoint)

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.batches_uri)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch=") and n[6:].isdigit())

    def partials(self, spark: SparkSession) -> DataFrame:
        """Current partial rows: the latest compacted version and every later batch."""
        schema = self.schema(spark)
        latest = versioned.latest(spark, self.compacted_uri)
        upto = -1
        parts = []
        if latest:
            compacted = spark.read.parquet(latest)
            upto = compacted.agg(F.max("upto")).first()[0]
            upto = -1 if upto is None else upto
            parts.append(compacted.select(*schema.names))
        if any(b > upto for b in self._batch_ids(spark)):
            batch_schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
            newer = spark.read.schema(batch_schema).parquet(self.batches_uri).where(F.col("batch") > upto)
            parts.append(newer.select(*schema.names))
        if not parts:
            return spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self, spark: SparkSession) -> str | None:
        """Write the merge of all current partials as a new compacted version; returns its folder."""
        ids = self._batch_ids(spark)
        if not ids:
            return None
        merged = self.merge(self.partials(spark)).withColumn("upto", F.lit(ids[-1]).cast("bigint"))
        return versioned.write_next(merged, self.compacted_uri)
