"""Start, monitor and restart groups of streaming queries."""

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillcast.session import session_defaults, get_shuffle_partition_count
from rillcast.storage.filesystem import FileSystem

log = logging.getLogger(__name__)

# Keyword arguments of DataStreamWriter.trigger.
Trigger = Mapping[str, object]


def every(interval: str) -> Trigger:
    """Return a processing-time trigger that fires every ``interval``, such as ``"30 seconds"``."""
    return {"processingTime": interval}


AVAILABLE_NOW: Trigger = {"availableNow": True}
NO_DELAY_TRIGGER: Trigger = every("0 seconds")

# State that grows with key cardinality is kept off-heap in RocksDB, and only its changelog is uploaded.
# Row count tracking is disabled because it adds a lookup to every write.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default checkpoint file manager spawns processes for every rename, and Hadoop already
# checksums each file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2
_settings_lock = threading.Lock()


class JobFailed(RuntimeError):
    """Raised when one of a job's queries fails, after its other queries have been stopped."""

    def __init__(self, checkpoint: str, cause: StreamingQueryException):
        super().__init__(f"the query with checkpoint {checkpoint} failed: {cause}")
        self.checkpoint = checkpoint


class Job:
    """Streaming queries, keyed by checkpoint, that succeed or fail together. Exiting a ``with`` block stops them."""

    def __init__(self, queries: Mapping[str, StreamingQuery]):
        self.queries = dict(queries)

    def wait(self) -> None:
        """Block until all queries have terminated. The first failure stops the rest and is raised."""
        active_queries = dict(self.queries)
        with self:
            while active_queries:
                for checkpoint, query in list(active_queries.items()):
                    with self._watching(checkpoint):
                        if query.awaitTermination(_POLL_SECONDS):
                            del active_queries[checkpoint]

    def catch_up(self) -> None:
        """Block until each query in turn has processed all available data, and leave them running."""
        for checkpoint, query in self.queries.items():
            with self._watching(checkpoint):
                query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    @contextmanager
    def _watching(self, checkpoint: str) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException as error:
            self.stop()
            raise JobFailed(checkpoint, error) from error


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    large_state: bool = False,
) -> Job:
    """Start a query, or resume it if ``checkpoint`` has been used before."""
    defaults = {"spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark))}
    if large_state:
        defaults |= _LARGE_STATE_CONF
    if FileSystem(spark, checkpoint).is_local:
        defaults |= _LOCAL_CHECKPOINT_CONF
    # A query copies the session configuration when it starts.
    with _settings_lock, session_defaults(spark, defaults):
        return Job(
            {
                checkpoint: writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            }
        )


def start_concurrently(start_fns: Iterable[Callable[[], Job]]) -> Job:
    """Start several jobs and combine them into one. If any fails to start, stop those already started."""
    combined_job = Job({})
    try:
        for start_fn in start_fns:
            combined_job.queries |= start_fn().queries
    except BaseException:
        combined_job.stop()
        raise
    return combined_job


def fan_out(
    df: DataFrame,
    branches: Mapping[str, Callable[[DataFrame, str], Job]],
    checkpoint: str,
) -> Job:
    """Fan a stream out to concurrent branches, each with its own checkpoint so that it recovers independently."""
    return start_concurrently(
        lambda name=name, branch=branch: branch(df, f"{checkpoint}/{name}")
        for name, branch in branches.items()
    )


def start_in_stages(start_fns: Iterable[Callable[[], Job]], trigger: Trigger) -> Job:
    """Start a pipeline of dependent jobs. With ``AVAILABLE_NOW``, each finishes before the next starts."""
    if trigger != AVAILABLE_NOW:
        return start_concurrently(start_fns)
    *upstream_start_fns, last_start_fn = start_fns
    for start_fn in upstream_start_fns:
        start_fn().wait()
    return last_start_fn()


def supervise(start_fn: Callable[[], Job], restarts: int = 0) -> list[JobFailed]:
    """Run a job to completion, restarting it from its checkpoints on failure. Return the failures that were retried."""
    failures = []
    while True:
        try:
            start_fn().wait()
            return failures
        except JobFailed as failure:
            if len(failures) >= restarts:
                raise
            failures.append(failure)
            log.warning(
                "restart %d of %d after a failure at %s",
                len(failures),
                restarts,
                failure.checkpoint,
            )
