"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from io import BytesIO
from operator import call
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from visitrisk.sources.files import SharedPath
from visitrisk.sources.scratch import create_scratch_folder

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Late records are never dropped, so streaming state is unbounded and is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Building the matrix generates more codegen stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_library = WeakSet()
_ship_library_lock = Lock()


def session_builder(app_name: str = "visitrisk") -> SparkSession.Builder:
    """Return a session builder with the library's config; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if executors do not have it installed.

    If the package was loaded from an archive, assume it was already distributed with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        if sc not in _contexts_with_library and package_dir.is_dir():
            path = (
                SharedPath(spark, create_scratch_folder(spark, "library"))
                / f"{package_dir.name}-tasks.zip"
            )
            path.write_bytes(_zip_package(package_dir))
            sc.addPyFile(path.uri())
            _contexts_with_library.add(sc)


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to an optional ``limit``, and return results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=limit or len(actions)) as pool:
        return list(
            pool.map(
                call, [inheritable_thread_target(spark)(action) for action in actions]
            )
        )
