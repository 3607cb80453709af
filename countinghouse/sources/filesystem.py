"""Minimal file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically so readers never see a partial write. Fails if it exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")

    def move_into(self, target_dir: Location) -> None:
        """Move this path into ``target_dir``, creating it if needed. Fails on a name conflict."""
        target = target_dir / self._path.getName()
        self._files.mkdirs(target_dir._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} into {target_dir}")

    def summary(self) -> list[int]:
        """Return the file count, size in bytes and modification time, for change detection."""
        content_summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return [
            content_summary.getFileCount(),
            content_summary.getLength(),
            modified_at,
        ]

    def make_temporary_folder(self, purpose: str) -> TemporaryFolder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        return TemporaryFolder(self._spark, str(self), purpose)


def read_parquet_column_names(df: DataFrame) -> list[str]:
    """Read column names from the footer of one input Parquet file, without running a Spark job."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return df.columns
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(input_files[0]))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, path
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


class TemporaryFolder(Location):
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/countinghouse-{purpose}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
