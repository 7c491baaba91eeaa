"""Atomic file publication through a commit log.

Each write goes to a new directory, which becomes visible once a versioned commit record references it. If a job fails
mid-write, readers still see the previous version. Existing files are never overwritten.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from reelmart.sources import files

LOG_FOLDER = "_commits"


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. The failed write is not visible and is safe to retry."""


class CommitLog:
    """The versioned commit records for a storage location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = f"{location}/{LOG_FOLDER}"

    def latest_version(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search to avoid listing a long log."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit record for the given version."""
        return json.loads(files.read_text(self._spark, self._file(version)))

    def add(self, version: int, record: dict[str, Any]) -> None:
        """Write a commit record. Raises ConcurrentWriteError if the version already exists."""
        try:
            files.write_text_atomically(
                self._spark, self._file(version), json.dumps(record, indent=1)
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"Another job has written {self._file(version)} in the meantime."
            ) from None

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


def new_folder_name(version: int) -> str:
    """Generate a directory name that sorts by version and won't collide with output from a failed attempt."""
    return f"{version:08d}-{uuid.uuid4().hex[:12]}"


def publish_folder(
    spark: SparkSession, location: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a new subdirectory of `location`, commit it as the current version and return its path."""
    log = CommitLog(spark, location)
    version = log.latest_version() + 1
    name = new_folder_name(version)
    write(f"{location}/{name}")
    log.add(version, {"folder": name})
    return f"{location}/{name}"


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the most recently committed directory at `location`."""
    log = CommitLog(spark, location)
    version = log.latest_version()
    if not version:
        raise FileNotFoundError(f"Nothing has been published at {location}.")
    return f"{location}/{log.read(version)['folder']}"
