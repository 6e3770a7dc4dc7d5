"""Basic file operations for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Paths are relative to it. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path, self._file_util, self._array_util = (
            getattr(spark._jvm, f"org.apache.{name}")
            for name in (
                "hadoop.fs.Path",
                "hadoop.fs.FileUtil",
                "commons.lang3.ArrayUtils",
            )
        )
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def make(self, name: str = "") -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str) -> bool:
        """Check whether a file or directory exists."""
        return self._fs.exists(self._at(name))

    def values_of(self, column: str, subdir: str = "") -> list[str]:
        """List the partition values of the ``column=value`` directories directly under ``subdir``."""
        paths = self._file_util.stat2Paths(
            self._fs.globStatus(self._at(f"{subdir}/{column}=*"))
        )
        # Fetch all paths from the JVM as one string; a Py4J call per path would make large listings slow.
        return sorted(
            re.findall(
                rf"/{column}=([^/,}}]*)(?=,\w+:/|}}$)", self._array_util.toString(paths)
            )
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a directory in a single operation. Raise ``FileExistsError`` if the target exists."""
        source = self._at(name)
        target = self._at(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(source, target):
            raise OSError(f"Could not rename {self / name} to {self / new_name}.")
        # If the target was created concurrently, Hadoop moves the source into it instead of failing.
        if self.exists(f"{new_name}/{source.getName()}"):
            raise FileExistsError(self / new_name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)
