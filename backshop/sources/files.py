"""File operations for the commit protocol, on any Hadoop file system available to the session."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed by relative paths. `address` is its fully qualified path and `uri` is the escaped form."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = hadoop_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = lambda name: hadoop_path(f"{path}/{name}")
        qualified_path = self._system.makeQualified(hadoop_path(path))
        self.address = qualified_path.toString()
        self.uri = qualified_path.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f".{uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.reveal(temp_name, name):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def reveal(self, staging_path: str, target_path: str) -> bool:
        """Rename a staged file or directory. Returns False if the target exists or another process renames it first."""
        if self.exists(target_path):
            return False
        self._system.mkdirs(self._path(target_path).getParent())
        try:
            return self._system.rename(
                self._path(staging_path), self._path(target_path)
            )
        except Py4JJavaError:
            if self.exists(staging_path):
                raise
            return False
