"""File operations for jobs, on any file system that Spark can read."""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def real_address(self, path: str) -> str:
        """Return the URI of an existing path, resolved through any mount table."""
        return self._system.resolvePath(self._path(path)).toUri().toASCIIString()

    def disk_path(self, path: str) -> str | None:
        """Return the local OS path for a ``file:`` path, or None for any other scheme."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def paths_in_subfolders(self, folder: str) -> list[str]:
        """List the contents of all immediate subfolders using a constant number of JVM calls."""
        jvm = self._gateway.jvm
        list_status = self._system.listStatus
        to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        nested_paths = to_paths(list_status(to_paths(list_status(self._path(folder)))))
        joined = (
            getattr(jvm, "scala.Predef").genericWrapArray(nested_paths).mkString("\0")
        )
        return joined.split("\0") if joined else []

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another job has written {path} in the meantime.")

    def put_in_place(self, temp_path: str, path: str) -> None:
        """Rename a newly written file to its final path, overwriting any existing file."""
        target = self._path(path)
        parent = path.rpartition("/")[0]
        if parent not in self._made_folders:
            self._system.mkdirs(target.getParent())
            self._made_folders.add(parent)
        self._rename_over(self._path(temp_path), target)

    @cached_property
    def _rename_over(self) -> Callable[[object, object], None]:
        """Hadoop's overwriting rename, cached because the lookup takes many JVM calls."""
        jvm, fs = self._gateway.jvm, self._system
        modes = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(modes, 1)
        options[0] = modes.OVERWRITE
        rename = getattr(jvm, "org.apache.hadoop.fs.FileUtil").rename
        return lambda source, target: rename(fs, source, target, options)


class ScratchFolder(HadoopFileSystem):
    """A temporary folder in ``parent``, hidden from Spark readers. Cleanup deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/_scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder(self.path)

    def close(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._path(self.path), True)
