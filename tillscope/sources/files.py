"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size, or the recursive directory size, in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Return the paths matching this glob pattern, in ascending order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> "Location | None":
        """Return the lexicographically last path matching this glob pattern, if any."""
        statuses = self._fs.globStatus(self._path)
        return (
            Location(self._spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def outer_files(self) -> list["Location"]:
        """Return this file, or this directory's first and last data files. The path must exist."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        if self._fs.isFile(self._path):
            return [self]
        statuses = self._fs.globStatus(self._path.suffix("/[^_.]*"))
        paths = sorted(
            {statuses[index].getPath().toString() for index in (0, -1) if statuses}
        )
        return [
            file for path in paths for file in Location(self._spark, path).outer_files()
        ]

    def read_bytes(self, offset: int, length: int) -> bytes:
        stream = self._fs.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes(0, self.size()).decode()

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{self} cannot be moved to {target}")

    def publish_text(self, text: str) -> None:
        """Create this file atomically so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self} was written by someone else")


class ManagedFolder(Location):
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
