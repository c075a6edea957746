"""An exactly-once streaming sink for stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cluster.scratch import scratch_scope
from tillhouse.sources.store import Transaction, TableStore

# State is unbounded without a watermark. Keep it off-heap unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies its batches to a store. Each store supports one stream.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a
    restart is either applied for the first time or skipped as already committed.
    """

    stream: DataFrame
    store: TableStore
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str
    #: Whether ``apply`` has pending work even if the stream has no new rows.
    has_other_input: Callable[[], bool] = lambda: False
    #: Whether the stream's state grows with the data. If not, it may stay on the heap.
    state_grows: bool = True

    def start(self, interval: str) -> StreamingQuery:
        """Start or resume the job, triggering a batch every ``interval``, such as ``"1 minute"``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data, then stop. The tables are created even if there is no data."""
        self._start(availableNow=True).awaitTermination()
        if self.store.last_batch < 0 or self.has_other_input():
            self._commit(
                self.store.spark.createDataFrame([], self.stream.schema).limit(0), -1
            )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )
        conf = self.stream.sparkSession.conf
        # A query copies the session config on start, so the config can be restored afterwards.
        with _start_lock:
            added_keys = [
                key
                for key in STATE_SETTINGS
                if self.state_grows and conf.get(key, None) is None
            ]
            try:
                for key in added_keys:
                    conf.set(key, STATE_SETTINGS[key])
                return writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.store.root}/_checkpoint"
                )
            finally:
                for key in added_keys:
                    conf.unset(key)

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.last_batch:
            self._commit(batch, batch_id)
        else:
            # Spark's state store only advances when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), self.store.change(batch_id) as change:
            self.apply(change, batch)
