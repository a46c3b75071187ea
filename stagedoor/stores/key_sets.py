"""A bucketed key index of a large static table, built once so that many small batches can be checked against it."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from stagedoor.operators.sizing import broadcast_if_small, get_input_bytes
from stagedoor.storage import files
from stagedoor.storage.buckets import BUCKET_ROWS, BucketedFolder
from stagedoor.storage.commits import CommitFolder

_SOURCE_METADATA_FILE = "_source.json"


@dataclass(frozen=True)
class KeySet:
    """The distinct rows of ``keys``, stored under ``root`` and bucketed on the ``bucket_by`` column.

    Later runs reuse the index as long as the names and total size of the input files of ``keys`` are unchanged.
    If ``keys`` is not backed by files, the index is rebuilt on every run.
    """

    keys: DataFrame
    root: str
    bucket_by: str
    bucket_rows: int = BUCKET_ROWS

    def lacks(self, df: DataFrame) -> DataFrame:
        """Return the rows of the materialized ``df`` whose key is not in the set. Keys containing a null never match.

        Buckets are filtered to the keys in ``df`` as they are read, so only matching keys are shuffled.
        """
        join_keys = self.keys.columns
        lookup_df = df.select(*join_keys)
        matched_df = self._filed.near(lookup_df).join(
            broadcast_if_small(lookup_df), join_keys, "left_semi"
        )
        return df.join(matched_df, join_keys, "left_anti")

    @cached_property
    def _filed(self) -> BucketedFolder:
        spark = self.keys.sparkSession
        fingerprint = self._source()
        versions = CommitFolder(spark, self.root)
        folder = versions.latest()
        if not (
            fingerprint
            and folder
            and files.read_json(spark, f"{folder}/{_SOURCE_METADATA_FILE}")
            == fingerprint
        ):
            with versions.replacing() as folder:
                self._at(folder).write(self.keys.distinct(), self.bucket_rows)
                files.write_json(
                    spark, f"{folder}/{_SOURCE_METADATA_FILE}", fingerprint
                )
        return self._at(folder)

    def _source(self) -> dict | None:
        paths = "\n".join(sorted(self.keys.inputFiles()))
        return (
            {
                "files": hashlib.sha256(paths.encode()).hexdigest(),
                "bytes": get_input_bytes(self.keys),
            }
            if paths
            else None
        )

    def _at(self, folder: str) -> BucketedFolder:
        return BucketedFolder(
            self.keys.sparkSession, folder, self.keys.schema.toDDL(), self.bucket_by
        )
