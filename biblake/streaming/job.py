"""Base class for streaming jobs: file sources, one commit per micro-batch, and checkpoint recovery.

Records may arrive months late and none may be dropped, so no watermark could ever evict state.
The jobs therefore keep their state in store tables instead of on the executors. A micro-batch
updates all of a job's tables in one commit, and every merge is idempotent, so replaying a batch
after a crash has no effect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from biblake.schemas import SCHEMAS
from biblake.sources.files import Location
from biblake.sources.scratch import scratch_scope
from biblake.sources.store import Draft, MissingTableError, Store


class StreamJob(ABC):
    """Incrementally update ``table`` in the store at ``output`` from files landing in ``data_dir``.

    Each job needs its own store. Restarting with the same ``output`` resumes from the checkpoint.
    """

    table: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = Store(spark, output)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def prepare(self, draft: Draft) -> None:
        """Create the job's tables before its first batch."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``merge``."""

    @abstractmethod
    def merge(self, draft: Draft, batch: DataFrame) -> None:
        """Merge a batch into the tables. Event order and duplicates must not affect the result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, stop after available files."""
        events, draft = self.events(), self.store.begin()
        if self.table not in draft:
            self.prepare(draft)
            draft.commit()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            events.writeStream.foreachBatch(self._commit_batch)
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{self.table}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.store.snapshot().read(self.table)

    def source(self, name: str) -> DataFrame:
        """Read a table in ``data_dir`` as a stream with its declared schema."""
        if not Location(self.spark, f"{self.data_dir}/{name}.parquet").exists():
            raise MissingTableError(f"{self.data_dir} has no {name}.parquet to follow")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")

    def _commit_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.spark):
            draft = self.store.begin()
            self.merge(draft, batch)
            draft.commit()
