"""Run a loader on a Structured Streaming file source.

Spark's checkpoint determines which files belong to a micro-batch and replays the same batch after
a crash. Each table commits the batch ID together with its rows, so replays are idempotent. Stream
state therefore lives in ordinary tables: it is queryable, its partition count is not fixed on the
first run, and it accepts arbitrarily late records that a watermark would drop.

The stream itself only lists new files. Each batch of files is validated and then read like any other
source, so a file with a missing column fails the stream and loader filters are pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.loads.load import LoadBatch, Loader
from tallyhouse.models.orders import clean_orders
from tallyhouse.sources.readers import read_with_schema, ensure_parallelism
from tallyhouse.sources.schema import SOURCE_SCHEMA
from tallyhouse.storage import Run, Scratch, Warehouse

BATCH_BYTES = 256 << 30

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SIMULATED_FAILURE_MESSAGE = "stopped on purpose after the first batch"


@dataclass(frozen=True)
class Stream:
    """A stream definition: a loader and the declared schema of its input files."""

    name: str
    loader: Loader
    schema: StructType = field(default_factory=lambda: SOURCE_SCHEMA)

    def start(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start or resume from the warehouse's checkpoint, in batches of whole files up to `batch_bytes`.

        With a trigger `interval` such as '1 minute', the stream keeps running. Without one, it
        processes the available files and stops.
        """
        spark = warehouse.spark
        feed = f"stream {self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if file_paths := [row.path for row in batch_df.collect()]:
                orders_df = clean_orders(
                    read_with_schema(spark, landing_dir, self.schema, file_paths)
                )
                self.loader(
                    warehouse, LoadBatch(orders_df, batch_id, Run(feed, batch_id, feed))
                )

        reader = (
            spark.readStream.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        paths_df = (
            reader.option("maxBytesPerTrigger", batch_bytes)
            .load(landing_dir)
            .select("path")
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = paths_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{warehouse.path}/stream_progress/{self.name}"
        ).start()

    def backfill(
        self, warehouse: Warehouse, source_path: str, batch_bytes: int = BATCH_BYTES
    ) -> Warehouse:
        """Backfill a new warehouse by reading a stored table's files in place, simulating a crash and restart.

        The failure is injected at the worst point: after the first batch is written, before its checkpoint commit.
        """

        def load_then_fail(target: Warehouse, load: LoadBatch) -> None:
            self.loader(target, load)
            raise InterruptedError(_SIMULATED_FAILURE_MESSAGE)

        try:
            replace(self, loader=load_then_fail).start(
                warehouse, source_path, None, batch_bytes
            ).awaitTermination()
        except StreamingQueryException as exc:
            if _SIMULATED_FAILURE_MESSAGE not in str(exc):
                raise
        self.start(warehouse, source_path, None, batch_bytes).awaitTermination()
        return warehouse

    def replay(self, warehouse: Warehouse, batches: Iterable[DataFrame]) -> Warehouse:
        """Populate a new warehouse by writing each batch to a landing directory and running the stream once on it."""
        with Scratch(warehouse.spark) as scratch:
            for batch_df in batches:
                ensure_parallelism(batch_df).write.mode("append").parquet(scratch.path)
                self.start(
                    warehouse, scratch.path, batch_bytes=2**63 - 1
                ).awaitTermination()
        return warehouse
