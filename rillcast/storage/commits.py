"""Write-then-rename output directories, which make ``foreachBatch`` sinks atomic and idempotent.

Output is written to a hidden staging directory and then renamed to ``commit=N``. Nothing is ever overwritten, so an
interrupted write leaves earlier commits intact. Like Spark's own checkpoints, this requires a file system
with atomic rename and a single writer at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rillcast.storage.filesystem import FileSystem

COMMIT_COLUMN = "commit"
_COMMIT_METADATA_FILE = "_receipt.json"


@dataclass(frozen=True)
class Delivery:
    """The idempotency key of a write: a writer ID and a sequence number that increases with each of its writes."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A completed write, with its metadata (``facts``) and each writer's last sequence number (``delivered``)."""

    number: int
    path: str
    facts: dict
    delivered: dict[str, int]


class CommitFolder:
    """A directory of sequentially numbered commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._latest: Commit | None = None
        self._written_here: set[int] = set()

    def path(self, number: int) -> str:
        return f"{self.root}/{COMMIT_COLUMN}={number}"

    def latest(self) -> Commit | None:
        """Return the latest commit. Numbers are contiguous, so it stays cached until another writer adds the next."""
        if self._latest is None or self.files.exists(
            self.path(self._latest.number + 1)
        ):
            numbers = self._numbers()
            self._latest = self._load(numbers[-1]) if numbers else None
        return self._latest

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._load(number) for number in self._numbers()]

    def add(
        self, write_fn: Callable[[str], dict | None], write_id: Delivery | None = None
    ) -> Commit | None:
        """Call ``write_fn`` to create a directory at a staging path, then commit it with the metadata returned.

        If ``write_id`` has already been committed, skip the write and return None.
        """
        previous = self.latest()
        last_sequence_numbers = dict(previous.delivered) if previous else {}
        if write_id:
            if last_sequence_numbers.get(write_id.writer, -1) >= write_id.number:
                return None
            last_sequence_numbers[write_id.writer] = write_id.number

        number = previous.number + 1 if previous else 0
        staging_name = uuid.uuid4().hex
        staging_path = f"{self.root}/_drafts/{staging_name}"
        commit_path = self.path(number)
        self.files.make_folder(f"{self.root}/_drafts")
        try:
            metadata = write_fn(staging_path) or {}
            self.files.write_json(
                f"{staging_path}/{_COMMIT_METADATA_FILE}",
                {"facts": metadata, "delivered": last_sequence_numbers},
            )
            self.files.rename(staging_path, commit_path)
        except Exception:
            self.files.remove(staging_path)
            raise
        # If two writers race to rename, Hadoop moves the second writer's directory inside the first writer's.
        if self.files.exists(f"{commit_path}/{staging_name}"):
            self.files.remove(f"{commit_path}/{staging_name}")
            raise FileExistsError(f"another writer committed {commit_path}")
        self._written_here.add(number)
        self._latest = Commit(number, commit_path, metadata, last_sequence_numbers)
        return self._latest

    def discard_own(self, keep: set[int]) -> None:
        """Delete the data of commits written by this instance, except those in ``keep``. Metadata is retained."""
        for number in self._written_here - keep:
            for name in self.files.names(self.path(number)):
                self.files.remove(f"{self.path(number)}/{name}")
        self._written_here &= keep

    def _numbers(self) -> list[int]:
        prefix = f"{COMMIT_COLUMN}="
        names = self.files.names(self.root)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _load(self, number: int) -> Commit:
        path = self.path(number)
        return Commit(
            number, path, **self.files.read_json(f"{path}/{_COMMIT_METADATA_FILE}")
        )
