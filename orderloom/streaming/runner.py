"""Run a streaming query into a namespace with exactly-once semantics.

Each micro-batch's tables and batch ID are published atomically. If the query stops after publishing but before
committing its checkpoint, the batch is replayed, detected by its ID and skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom import files, schemas
from orderloom.errors import RefusedError
from orderloom.runtime import overriding, create_small_df
from orderloom.sources.namespace import Draft, Namespace
from orderloom.sources.tables import table_path

# Process a backlog in micro-batches of about this size, so a restart reprocesses at most one such batch.
MAX_BATCH_BYTES = 16 * 2**30

# Spark rejects chained aggregations by default, since upstream updates would be double-counted or fall behind a
# watermark. No stream here has a watermark, and ``aggregate_to_changelog`` retracts the value each update replaces.
STATEFUL_CORRECTNESS_CHECK_CONF = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory. ``path`` may also be a single file."""
    parent, _, name = files.escape_glob(files.qualify_path(spark, path)).rpartition("/")
    # The file source only accepts a single file when it is given as a glob pattern.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(f"{parent}/{{{name}}}")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one of the standard tables from a directory of ``<name>.parquet`` tables."""
    return read_parquet_stream(spark, table_path(data_dir, name), schemas.TABLES[name])


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``apply`` function that writes each micro-batch to the namespace at ``target``.

    Set ``chained`` if the stream chains aggregations through ``aggregate_to_changelog``.
    """

    name: str
    stream: DataFrame
    apply: Callable[[Draft, DataFrame], None]
    target: str
    chained: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint stored under the target.

        With an ``interval`` such as ``"1 minute"`` it keeps running; otherwise it processes available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._publish_batch)
            .trigger(**trigger)
        )
        with overriding(
            self.stream.sparkSession,
            {STATEFUL_CORRECTNESS_CHECK_CONF: "false"} if self.chained else {},
        ):
            return writer.option(
                "checkpointLocation", f"{self.target}/_streams/{self.name}"
            ).start()

    def catch_up(self) -> Namespace:
        """Process all available data and return the namespace. Its tables are empty if no data has ever arrived."""
        self.start().awaitTermination()
        namespace = Namespace(self.stream.sparkSession, self.target)
        if self._mark not in namespace.marks:
            namespace.publish(
                self.apply, create_small_df(namespace.spark, [], self.stream.schema)
            )
        return namespace

    @property
    def _mark(self) -> str:
        return f"last batch of {self.name}"

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        namespace = Namespace(self.stream.sparkSession, self.target)
        last_batch_id = namespace.marks.get(self._mark, -1)
        if batch_id < last_batch_id:
            raise RefusedError(
                f"{self.name} has published batch {last_batch_id}, but its checkpoint is at {batch_id}"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be consumed so that upstream stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with namespace.draft() as draft:
            self.apply(draft, batch_df)
            draft.marks[self._mark] = batch_id


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late its duplicates arrive.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates are combined before the shuffle. In a streaming
    query ``current_timestamp`` is the batch timestamp, which stays the same when the batch is replayed after a restart.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_first")
    )
    return flagged_df.filter("is_first").drop("is_first")


def aggregate_to_changelog(
    stream_df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate a stream to one struct per key using ``agg_expr``, and emit the changes from each micro-batch.

    A changed key emits the fields of its new value with a ``sign`` of 1, and retracts its previous value, if any,
    with -1. Rows are partially aggregated before the shuffle, and a key's state grows by one value per micro-batch
    containing that key, regardless of row count.
    """
    aggregated_df = stream_df.groupBy(*keys).agg(
        F.struct(F.count("*").alias("rows_so_far"), agg_expr.alias("value")).alias(
            "entry"
        )
    )
    history_df = aggregated_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry"), asc=False).alias("entries")
    )
    versions_df = history_df.selectExpr(
        *keys, "entries[0].value AS new", "get(entries, 1).value AS old"
    )
    changelog_df = versions_df.filter("new IS DISTINCT FROM old").selectExpr(
        *keys, "stack(2, 1, new, -1, old) AS (sign, value)"
    )
    return changelog_df.filter("value IS NOT NULL").select(*keys, "value.*", "sign")


def running_totals(
    draft: Draft, table: str, deltas_df: DataFrame, key: str
) -> DataFrame:
    """Sum a micro-batch's deltas by key and add the totals stored in a small table, if that table exists."""
    if table in draft:
        deltas_df = draft.read(table).select(deltas_df.columns).union(deltas_df)
    return deltas_df.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in deltas_df.columns if column != key)
    )
