"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of non-hidden entries matching a glob, or an empty list if the path is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._root, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def finished(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of subdirectories that match a glob and contain a ``_SUCCESS`` marker."""
        markers = self._files.globStatus(self._child(f"{pattern}/_SUCCESS")) or []
        split_paths = (marker.getPath().toString().split("/") for marker in markers)
        return sorted(
            "/".join(segments[-2 - pattern.count("/") : -1]) for segments in split_paths
        )

    def fingerprint(self) -> list[int]:
        """Return the file count, total size and modification time, used to detect added or rewritten data."""
        summary = self._files.getContentSummary(self._root)
        modification_time = self._files.getFileStatus(self._root).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modification_time]

    def read_note(self, name: str) -> dict:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_note(self, name: str, content: dict) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.holds(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"another writer created {self.path}/{new_name} first"
            )

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)


def create_success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that always creates the ``_SUCCESS`` marker on commit, since readers rely on it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a :func:`create_success_marker_writer` in overwrite mode. Fail if ``path`` has non-dataset entries."""
    unexpected_entries = [
        name
        for name in HadoopPath(df.sparkSession, path).names()
        if not name.startswith("part-")
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, so it is not a dataset that may be replaced"
        )
    return create_success_marker_writer(df).mode("overwrite")


class TempDirectory(HadoopPath):
    """A uniquely named directory under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/stockwright-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class RunProgressLog:
    """A batch job's progress log, stored as numbered JSON files in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest sequence number and its entry, or ``(0, {})`` if the log is empty."""
        names = self._folder.names("*.json")
        return (
            (int(names[-1].removesuffix(".json")), self._folder.read_note(names[-1]))
            if names
            else (0, {})
        )

    def write(self, sequence_number: int, entry: dict) -> None:
        """Write an entry at ``sequence_number``, failing if another writer has already created it."""
        self._folder.add_note(f"{sequence_number:010d}.json", entry)
