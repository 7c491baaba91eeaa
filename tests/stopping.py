"""Fault injection helpers that interrupt a job mid-run to simulate a node failure."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.errors import StreamingQueryException

from reelmart.sources.commits import CommitLog


class Stopped(Exception):
    """Raised when a test interrupts the job."""


@contextmanager
def stop_after(commits: int) -> Iterator[None]:
    """Allow the given number of commits, then fail each later commit after its files have been written."""
    original_add = CommitLog.add
    commit_counter = itertools.count()

    def add_or_fail(log: CommitLog, version: int, record: dict) -> None:
        if next(commit_counter) >= commits:
            raise Stopped
        original_add(log, version, record)

    with mock.patch.object(CommitLog, "add", add_or_fail):
        yield


def run_with_interruptions(
    job: Callable[[], object], commits_per_attempt: Iterator[int] | None = None
) -> int:
    """Restart the job until it completes and return the number of interruptions.

    By default, each attempt is allowed one commit.
    """
    for interruptions, max_commits in enumerate(
        itertools.islice(commits_per_attempt or itertools.repeat(1), 30)
    ):
        try:
            with stop_after(max_commits):
                job()
            return interruptions
        except Stopped:
            continue
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise
    raise AssertionError("The job makes no progress between stops.")
