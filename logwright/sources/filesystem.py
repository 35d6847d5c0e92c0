"""File operations used by the store, on any file system that Spark can access."""

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file listed for a scan. The file list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class FileSystem:
    """Hadoop file system wrapper for a root path, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return (
            statuses[len(statuses) - 1].getPath().toString() if len(statuses) else None
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Move a directory with a single rename. Return False if the target already exists."""
        if self.exists(target):
            return False
        self._rename(source, target)
        # If another job created the target concurrently, Hadoop nests the source inside it instead of failing.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self._rename(nested_path, source)
            return False
        return True

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def _rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
