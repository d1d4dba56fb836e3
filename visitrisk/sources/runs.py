"""Publish job output atomically using versioned run folders.

Each run writes to a new numbered subfolder of the output folder and adds a completion marker.
It then updates the ``LATEST`` pointer file, which readers use to locate the current output.
A rerun therefore supersedes the previous output only once complete, and readers never see a mix of runs.
Nothing is deleted; cleanup of older runs is left to the storage retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from visitrisk.sources.files import SharedPath

COMPLETION_MARKER = "_FINISHED"
POINTER_FILE = "LATEST"


@contextmanager
def new_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new run path and publish it as the latest output in ``folder`` if the block succeeds."""
    parent = SharedPath(spark, folder)
    run_name = _format_run_name(max(_list_run_numbers(parent), default=0) + 1)
    yield str(parent / run_name)
    (parent / run_name / COMPLETION_MARKER).write_bytes(b"")
    (parent / POINTER_FILE).replace_bytes(f"{run_name}\n".encode())


def resolve_latest_run(spark: SparkSession, folder: str) -> str:
    """Return the run path from ``LATEST``, falling back to the latest completed run, then ``folder``."""
    parent = SharedPath(spark, folder)
    if (pointer := parent / POINTER_FILE).exists():
        return str(parent / pointer.read_text().strip())
    runs = (
        parent / _format_run_name(number)
        for number in sorted(_list_run_numbers(parent), reverse=True)
    )
    return next(
        (str(run) for run in runs if (run / COMPLETION_MARKER).exists()), folder
    )


def _format_run_name(number: int) -> str:
    return f"run-{number:06}"


def _list_run_numbers(parent: SharedPath) -> list[int]:
    return [
        int(match[1])
        for name in parent.names("run-*")
        if (match := re.fullmatch(r"run-(\d+)", name))
    ]
