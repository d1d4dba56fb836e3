"""Small-file I/O and folder listings on any Hadoop-compatible file system configured in Spark."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through Spark's Hadoop configuration: local, ``hdfs://...``, ``s3a://...``, etc."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob pattern, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def new_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def short_lived_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        folder = self.new_temporary_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)
            self._fs.cancelDeleteOnExit(folder._path)

    def rename_to(self, target: "SharedPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def copy_to(self, target: "SharedPath") -> None:
        """Copy this file or folder to ``target`` on any file system. The target must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        if not file_util.copy(
            self._fs, self._path, target._fs, target._path, False, self._fs.getConf()
        ):
            raise OSError(f"Could not copy {self} to {target}")

    def read_text(self) -> str:
        if not self.exists():
            raise FileNotFoundError(f"No such file: {self}")
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_bytes(self, content: bytes) -> None:
        """Write a temporary sibling file and rename it over this one, so readers never see a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}")
        temp_path.write_bytes(content)
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._fs.makeQualified(temp_path._path),
            self._fs.makeQualified(self._path),
            rename_options,
        )

    def write_json(self, value: Any) -> None:
        self.write_bytes(
            f"{json.dumps(value, indent=2, ensure_ascii=False)}\n".encode()
        )

    def read_record(self) -> dict[str, Any]:
        """Read a JSON object, returning an empty dict if the file is missing or malformed (e.g. truncated)."""
        try:
            return json.loads(self.read_text())
        except (FileNotFoundError, ValueError):
            return {}
