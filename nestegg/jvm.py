"""Helpers for APIs that PySpark only exposes through the JVM: Hadoop file operations and input sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# These stores have atomic uploads but no atomic rename.
OBJECT_STORES = ("s3", "s3a", "gs")


class Files:
    """Small-file access on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified path of ``location``, including its scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.isFile(path)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def children(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        fs, path = self._locate(directory)
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def read_text(self, location: str) -> str:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        _write_file(*self._locate(location), content, overwrite=False)

    def swap_text(self, location: str, text: str) -> None:
        """Replace a file atomically, so readers see either the old or the new content."""
        fs, path = self._locate(location)
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}")
        scheme = fs.getUri().getScheme()
        if scheme in OBJECT_STORES:
            _write_file(fs, path, text.encode(), overwrite=True)
        elif scheme == "file":
            # Use the raw file system: the default one writes checksum sidecar files, which need a second rename.
            _write_file(
                fs.getRawFileSystem(), temp_path, text.encode(), overwrite=False
            )
            if not fs.getRawFileSystem().rename(temp_path, path):
                raise OSError(f"could not replace {location}")
        else:
            _write_file(fs, temp_path, text.encode(), overwrite=False)
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                temp_path, path, options
            )

    def expire_at_exit(self, temp_dir: str) -> None:
        """Register a directory created by this application for deletion on exit."""
        fs, path = self._locate(temp_dir)
        fs.deleteOnExit(path)

    def expire_now(self, temp_dir: str) -> None:
        """Immediately delete a directory registered with ``expire_at_exit``. Other paths are ignored."""
        fs, path = self._locate(temp_dir)
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)


def _write_file(fs, path, content: bytes, overwrite: bool) -> None:
    stream = fs.create(path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total storage size of the inputs to ``df``. Inputs of unknown size count as very large."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(index).computeStats().sizeInBytes()))
        for index in range(inputs.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
