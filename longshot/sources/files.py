"""Helpers for small files and directories, built on the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._sequences = getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The directory's URI, with scheme and host, for readers that lack Spark's defaults."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, independent of working directory and default file system."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, *parts: str) -> str:
        """Join ``parts`` onto this directory's path."""
        return "/".join([self.path, *parts])

    def has(self, *parts: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._at(*parts))

    def is_folder(self, *parts: str) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._at(*parts))

    def names(self, *parts: str) -> list[str]:
        """List the sorted entry names of this directory or a subdirectory; empty if missing."""
        if not self.has(*parts):
            return []
        paths = self._files.stat2Paths(self._file_system.listStatus(self._at(*parts)))
        # Fetching one string over Py4J is much faster than fetching thousands of objects.
        joined_paths = self._sequences.make(paths).mkString("\n")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\n") if path
        )

    def read_text(self, *parts: str) -> str:
        """Read a small text file into memory."""
        with closing(self._file_system.open(self._at(*parts))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str, *parts: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        with closing(self._file_system.create(self._at(*parts))) as stream:
            stream.write(text.encode())

    def make_folder(self, *parts: str) -> None:
        """Create a directory if it does not exist."""
        self._file_system.mkdirs(self._at(*parts))

    def mark(self, *parts: str) -> None:
        """Create an empty marker file. This is atomic even on an object store."""
        self.write_text("", *parts)

    def rename(self, source: str, target: str) -> bool:
        """Rename a path within this directory and return whether it succeeded."""
        return self._file_system.rename(self._at(source), self._at(target))

    def remove(self, name: str, *parts: str) -> None:
        """Recursively delete a child path. Callers should only delete paths they created."""
        self._file_system.delete(self._at(name, *parts), True)

    def _at(self, *parts: str):
        return self._hadoop_path(self.child(*parts))
