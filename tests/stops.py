"""Fault injection helpers that fail a job or task at a chosen point."""

import itertools
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rooftop_analytics.filesystem import Folder


@contextmanager
def stopped_at_commit(number: int, just_after: bool = False):
    """Inject a failure just before (or just after) the ``number``-th commit rename and assert that the job fails."""
    original_rename = Folder.rename
    commit_counter = itertools.count(1)

    def rename_or_fail(*args, **kwargs):
        should_fail = next(commit_counter) == number
        if just_after or not should_fail:
            original_rename(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing retries by failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.repartition(2).mapInArrow(yield_then_fail_once, df.schema)
