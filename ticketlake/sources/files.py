"""Helpers for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory. Intended for marker files and listings, not for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._fs.getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List entry names, or [] if the directory is missing. Names must not contain commas."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Concatenate in the JVM, since fetching entries one by one takes seconds for a long log.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return listing[1:-1].replace(f"{paths[0].getParent()}/", "").split(",")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str | None:
        """Return the file's text, or None if it doesn't exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically, raising ``OSError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.path}-{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
