"""Utilities for Hadoop-compatible file systems and the shared directory for intermediate results."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local

STORE_SETTING = "spark.tickloom.store"


class Storage:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers don't provide."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_on_disk(self, path: str) -> bool:
        """Return whether `path` is on a local or mounted disk rather than HDFS or an object store."""
        return self._resolve(path)[0].getUri().getScheme() == "file"

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if `path` is a directory or does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return [status.getLen() for status in fs.globStatus(hadoop_path) or []]

    def move(self, source: str, destination: str) -> None:
        """Rename atomically so that readers never see a partial directory."""
        fs, source_path = self._resolve(source)
        if self.exists(destination) or not fs.rename(
            source_path, self._resolve(destination)[1]
        ):
            raise OSError(f"cannot move {source} to {destination}")

    def set_time(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time, which file stream sources use to order their input."""
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created in this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new temporary directory under `parent`, and delete it and its contents on exit."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)

    def remember(self, path: str, default_factory: Callable[[], Any]) -> Any:
        """Return the JSON value stored at `path`, computing and saving it first if the file is missing."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            content = json.dumps(default_factory()).encode()
            temp_path = f"{path}.{uuid.uuid4().hex}"
            output_stream = fs.create(self._resolve(temp_path)[1])
            try:
                output_stream.write(content)
            finally:
                output_stream.close()
            self.move(temp_path, path)
        input_stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def _resolve(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it gets a temporary folder that goes when Python exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/") if checkpoint_dir else _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one run's topics, tables and checkpoints."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def get_job_dir(spark: SparkSession, job_name: str) -> str:
    """Return a job's directory: under `spark.tickloom.store` if set, so later runs can resume, else a unique path."""
    store_dir = spark.conf.get(STORE_SETTING, None)
    return (
        f"{store_dir.rstrip('/')}/{job_name}"
        if store_dir
        else new_run_dir(spark, job_name)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the shared directory and read it back, so the result survives executor loss.

    This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics for join planning.
    """
    return _write_and_reload(df, new_run_dir(df.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` that writes to a new temporary directory, deleted on exit."""
    with Storage(spark).own_folder(get_shared_dir(spark), "scratch") as scratch_dir:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex[:12]}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
