"""Shared sources, checkpointing and sinks (append and upsert) for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaystar.model import Extract
from quaystar.sinks.keyed import KeyedTable
from quaystar.sinks.store import Store
from quaystar.sources.extracts import ExtractFolder

# Late rows must always be counted, so state is never evicted. RocksDB keeps it on disk instead of
# on the heap, each batch uploads only its changelog, and row counting is off to keep writes cheap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Streams files from `landing` as they arrive and writes the results to `store`.

    A job restarted with the same `checkpoints` folder resumes where it stopped. Without a trigger
    `interval` such as '1 minute', it processes the available files and terminates.
    `state_partitions` defaults to the session's shuffle partitions, and is fixed by the first run.
    """

    landing: ExtractFolder
    store: Store
    checkpoints: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, extract: Extract) -> DataFrame:
        """Read incoming files for `extract` as a streaming DataFrame of raw values."""
        return self.landing.read_stream(self.store.spark, extract, self.files_per_batch)

    def append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append each row to `table` exactly once. Files become visible when their batch commits."""
        with _temporary_session_settings(self.store.spark, self._state_settings()):
            return self._writer(df, table).toTable(
                self.store.qualified(table), format="parquet"
            )

    def keep_current(
        self,
        aggregated_df: DataFrame,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply `transform` to the groups updated in each micro-batch and upsert them into `table`.

        Rows hold full aggregate values rather than increments, so replaying a batch is idempotent.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > 0 and not table.exists():
                raise ValueError(
                    f"{table.name} is gone, but its checkpoint says it was filled"
                )
            table.merge(transform(batch_df))

        writer = self._writer(aggregated_df, table.name).foreachBatch(upsert_batch)
        with _temporary_session_settings(self.store.spark, self._state_settings()):
            return writer.start(outputMode="update")

    def _writer(self, df: DataFrame, table: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.checkpoints.rstrip('/')}/{table}"
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def _state_settings(self) -> dict[str, str]:
        conf = self.store.spark.conf
        settings = {
            name: conf.get(name, None) or value
            for name, value in ROCKSDB_STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` while a query starts and copies them, then restore the session config."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
