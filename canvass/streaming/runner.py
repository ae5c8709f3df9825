"""Helpers for writing a stream to a table with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from canvass.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config on startup, so queries must not start concurrently.
_query_start_lock = threading.Lock()


def run_available_now(
    stream: DataFrame,
    output: str,
    on_batch: Callable[[DataFrame, str], None],
    mode: Literal["append", "update"] = "append",
    state_on_disk: bool = False,
) -> None:
    """Process all data added since the last run with ``on_batch``, then stop.

    ``on_batch`` receives each micro-batch and its tag. After a failure, the incomplete batch is
    replayed with the same rows and tag, which lets ``KeyedTable`` apply it exactly once.
    ``state_on_disk`` enables the RocksDB state store, for state that grows with the data.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: on_batch(batch, f"batch-{batch_id}"))
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    with _query_start_lock:
        prev_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
        conf.set(
            _STATE_STORE_PROVIDER_KEY,
            _ROCKSDB_PROVIDER if state_on_disk else prev_provider,
        )
        try:
            query = writer.start()
        finally:
            conf.set(_STATE_STORE_PROVIDER_KEY, prev_provider)
    query.awaitTermination()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for use before any data has arrived."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def maintain_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output: str, state_on_disk: bool = False
) -> DataFrame:
    """Upsert a streaming aggregate's changed groups into ``<output>/table``; return that table."""
    table = KeyedTable(agg_df.sparkSession, f"{output}/table", keys)

    def upsert(updates: DataFrame, tag: str) -> None:
        if tag in table.tags():
            # Spark commits a batch's state only as its rows are consumed, even on a replay.
            updates.write.format("noop").mode("append").save()
        else:
            table.apply(tag, updates)

    run_available_now(agg_df, output, upsert, "update", state_on_disk)
    return table.read() if table.tags() else create_empty_batch(agg_df)
