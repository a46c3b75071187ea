"""A folder-backed table with atomic commits."""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stagedoor.storage import files

# Partition column exposed to readers; its values sort in commit order.
COMMIT_COLUMN = "commit"
CURRENT_POINTER_FILE = "_current.json"


@dataclass(frozen=True)
class CommitFolder:
    """A table where each write goes to its own subfolder and becomes visible once its commit marker exists.

    An interrupted write leaves no marker, so it is never read and is safe to retry.
    Read all commits for an append-only table, or the latest commit for a snapshot table.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def commits(self) -> dict[int, str]:
        """Return the folder of each completed commit, keyed by commit ID, oldest first."""
        markers = files.list_children(self.spark, f"{self.root}/_commits")
        return {
            int(
                m.name.removeprefix(f"{COMMIT_COLUMN}=").split("-")[0]
            ): f"{self.root}/{m.name}"
            for m in markers
        }

    def latest(self) -> str | None:
        return next(reversed(self.commits().values()), None)

    @contextmanager
    def adding(self, commit_id: int | None = None) -> Iterator[str]:
        """Yield an empty folder, and commit it if the block exits without an error."""
        if commit_id is None:
            commit_id = max(self.commits(), default=-1) + 1
        folder = files.create_unique_folder(
            self.spark, self.root, f"{COMMIT_COLUMN}={commit_id:010d}"
        )
        yield folder
        files.write_json(
            self.spark,
            f"{self.root}/_commits/{folder.rsplit('/', 1)[-1]}",
            {"number": commit_id},
        )

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Like ``adding``, but the new commit supersedes the latest one.

        ``CURRENT_POINTER_FILE`` points external readers to the new commit's folder. The previous
        commit's files are deleted if this run wrote them; otherwise ``superseded`` reports them.
        """
        previous_folder = self.latest()
        with self.adding() as folder:
            yield folder
        files.write_json(
            self.spark, f"{self.root}/{CURRENT_POINTER_FILE}", {"folder": folder}
        )
        if previous_folder:
            files.delete_if_owned(self.spark, previous_folder)

    def superseded(self) -> list[str]:
        """List a snapshot table's old commit folders. They are no longer read, so their owner may delete them."""
        return [
            folder
            for folder in list(self.commits().values())[:-1]
            if files.exists(self.spark, folder)
        ]

    def append(
        self,
        rows: DataFrame,
        commit_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` as Parquet under ``commit_id``, which defaults to the next ID."""
        with self.adding(commit_id) as folder:
            rows.write.mode("append").partitionBy(*partition_by).parquet(folder)

    def replace(self, rows: DataFrame, **options: str | int) -> None:
        """Overwrite the table with ``rows``. ``options`` are passed to Spark's Parquet writer."""
        with self.replacing() as folder:
            rows.write.mode("append").options(**options).parquet(folder)

    def read_all(self, schema: str | None = None) -> DataFrame:
        """Read all commits, including the ``commit`` column. ``schema`` is required if there are no commits."""
        return self._read(list(self.commits().values()), schema)

    def read_some(
        self, commit_ids: Container[int], schema: str | None = None
    ) -> DataFrame:
        """Like ``read_all``, but read only the commits in ``commit_ids``."""
        return self._read(
            [
                folder
                for commit_id, folder in self.commits().items()
                if commit_id in commit_ids
            ],
            schema,
        )

    def _read(self, folders: list[str], schema: str | None) -> DataFrame:
        reader = self.spark.read.format("parquet")
        if folders:
            reader = reader.option("basePath", self.root)
        elif schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return reader.load(
            folders, schema=schema and f"{schema}, {COMMIT_COLUMN} string"
        )

    def read_latest(self) -> DataFrame:
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return self.spark.read.parquet(folder)
