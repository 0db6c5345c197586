"""Materialising an intermediate that several branches of one plan read.

Spark re-derives a DataFrame for every branch that uses it. An intermediate
that is small next to what produces it is written once as a Parquet table in
the cluster's shared checkpoint folder and read back: one computation, lineage
cut, safe against losing executors. (``checkpoint()`` would compute its input
twice, once to count and once to write, and stores rows uncompressed.)

The tables are temporary. A job that writes its own outputs runs inside
:func:`intermediates`, which removes what was materialised within it; the rest
(tables behind a DataFrame still to be read) is removed when the process ends.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_made: list[tuple[SparkSession, str]] = []  # by this process, outside any scope
_scopes = threading.local()  # .open: the same for each scope this thread is in
_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor can read and write.

    This is ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir``. A session that runs in one process may
    go without and gets a temporary folder; on a cluster its absence is an error,
    because executors do not see each other's disks.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if context.master.startswith("local") and not context.master.startswith("local-cluster"):
        if context.applicationId not in _local_folders:
            _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="shelfwatch-")
        return _local_folders[context.applicationId]
    raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")


def intermediate_path(spark: SparkSession) -> str:
    """A new path in the shared folder, for a table that is removed like those of :func:`materialize`."""
    path = f"{shared_folder(spark)}/shelfwatch-intermediate/{uuid.uuid4().hex}"
    scopes = getattr(_scopes, "open", None)
    (scopes[-1] if scopes else _made).append((spark, path))
    return path


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    ``reader`` is the session to read it in. A stream's batches belong to a session of
    their own, in which Spark does not adapt plans to the data.
    """
    spark = reader or df.sparkSession
    path = intermediate_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """The results of steps that do not need each other; their jobs run side by side.

    A job of few tasks leaves executors idle that another one can use. Tables
    materialised in the steps belong to the caller's :func:`intermediates`.
    """
    steps = list(steps)
    scopes = getattr(_scopes, "open", [])

    def run(step: Callable[[], T]) -> T:
        _scopes.open = scopes
        return step()

    with ThreadPoolExecutor(max(1, len(steps))) as threads:
        return list(threads.map(inheritable_thread_target(spark)(run), steps))


def _remove(made: list[tuple[SparkSession, str]]) -> None:
    """Remove folders that :func:`materialize` made in this process."""
    while made:
        spark, folder = made.pop()
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextlib.contextmanager
def intermediates():
    """Remove, on leaving, every table this thread materialised inside. Write the results before that."""
    if not hasattr(_scopes, "open"):
        _scopes.open = []
    _scopes.open.append([])
    try:
        yield
    finally:
        _remove(_scopes.open.pop())


@atexit.register
def _remove_all() -> None:
    with contextlib.suppress(Exception):  # the session may be gone already
        _remove(_made)
