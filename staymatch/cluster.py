"""Cluster utilities: shared scratch space, size limits and concurrent Spark actions."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staymatch.sources import files

BROADCAST_BYTES = "spark.staymatch.broadcastBytes"
GROUP_ROWS = "spark.staymatch.groupRows"
WHOLE_FILE_BYTES = "spark.staymatch.wholeFileBytes"
WORKING_SET_BYTES = "spark.staymatch.workingSetBytes"

_MAX_TASKS = 50_000

_process_dir_lock = threading.Lock()
_process_dirs: dict[str, str] = {}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table, item matrix or parameter set that a task loads in full."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task ranks; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "500000"))


def whole_file_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file that a task reads as a single value; larger files are streamed."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(256 << 20)))


def working_set_limit(spark: SparkSession) -> int:
    """Return the memory budget in bytes for stored parameter rows loaded for upcoming training steps."""
    return int(spark.conf.get(WORKING_SET_BYTES, str(4 * broadcast_limit(spark))))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, num_items: int, items_per_task: int = 1) -> int:
    """Choose a task count for independent work items: enough to use all cores, but capped to fit one shuffle."""
    return max(
        1,
        min(num_items, get_total_cores(spark)),
        min(num_items // items_per_task, _MAX_TASKS),
    )


def select_within_limit(sizes: Mapping[str, int], limit: int) -> set[str]:
    """Select names in ascending order of size while their total size stays within ``limit``."""
    selected = set()
    for name in sorted(sizes, key=lambda name: (sizes[name], name)):
        limit -= sizes[name]
        if limit < 0:
            break
        selected.add(name)
    return selected


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    with _process_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="staymatch-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir/name``, or a scratch path if ``out_dir`` is unset. Other contents are left untouched."""
    return f"{out_dir}/{name}" if out_dir else scratch_path(spark, name)


def _get_process_dir(spark: SparkSession) -> str:
    """Get or create this process's directory in shared storage. It is deleted on process exit."""
    shared_dir = get_shared_dir(spark)
    with _process_dir_lock:
        if shared_dir not in _process_dirs:
            _process_dirs[shared_dir] = f"{shared_dir}/intermediates-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(
                spark, _process_dirs[shared_dir]
            )
            fs.mkdirs(hadoop_path)

            @atexit.register
            def cleanup() -> None:
                with suppress(Py4JError, ConnectionError):
                    fs.delete(hadoop_path, True)

        return _process_dirs[shared_dir]


class ScratchFolder:
    """A new directory for intermediate tables, deleted when it or its ``parent`` is released, or on process exit."""

    def __init__(self, spark: SparkSession, parent: "ScratchFolder | None" = None):
        self.path = (
            f"{parent.path if parent else _get_process_dir(spark)}/{uuid.uuid4().hex}"
        )
        self._spark = spark

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete this directory and its contents."""
        files.delete_folder(self._spark, self.path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_) -> None:
        self.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to the shared directory and return a scan of it.

    The scan survives executor loss, supports column pruning and gives Spark accurate size statistics. Lazy
    results may depend on the table, so it is kept until the process exits.
    """
    return ScratchFolder(rows.sparkSession).store(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
