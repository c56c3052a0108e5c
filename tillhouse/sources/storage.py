"""Folder and marker-file operations that use the same Hadoop file systems and credentials as Spark's writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.workspace import make_unique_name

BATCH_BYTES_SETTING = "spark.tillhouse.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 << 30
# Unlike the default codec, zstd also compresses random text, such as UUIDs, to about half its size.
PARQUET_CODEC = "zstd"


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to it.

    ``path`` is absolute because the catalog and DataFrame writers resolve relative paths differently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _at(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._at())
        return self

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List the folder's entries, excluding those Spark treats as hidden."""
        if not self.has(""):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at())
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(
            name
            for name in names
            if not name.startswith(".") and ("=" in name or name[0] != "_")
        )

    def last_number(self) -> int:
        """Return the highest numeric entry name, or 0 if there is none."""
        return max((int(name) for name in self.names() if name.isdecimal()), default=0)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(make_unique_name("_draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subfolder. Anything left unpublished is deleted on exit."""
        name = make_unique_name("_staging")
        try:
            yield self / name
        finally:
            self._files.delete(self._at(name), True)

    def publish(self, staged_path: str, name: str) -> None:
        """Atomically move a staged folder into this folder as ``name``. Does nothing if ``name`` already exists."""
        if self.has(name):
            return
        self.create()
        if not self._files.rename(self._new_path(staged_path), self._at(name)):
            raise OSError(f"Could not publish {staged_path} as {self.path}/{name}")

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read all Parquet files under the folder. The result is empty if nothing has been written yet."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.create().path)
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this folder, which must not exist yet, and read it back."""
        df.write.parquet(self.path, compression=PARQUET_CODEC)
        return self.read_parquet(df.schema)

    def stream(
        self, file_format: str, schema: StructType | str, **options: str
    ) -> DataFrame:
        """Stream the files under the folder, processing each file once.

        The session's ``BATCH_BYTES_SETTING`` limits the bytes per micro-batch, so a backlog is processed incrementally
        and a failure replays only one batch. By default, Spark ignores files a week older than the newest it has seen.
        This stream accepts arbitrarily late files, at the cost of tracking every file name.
        """
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.format(file_format).schema(schema)
        reader = reader.options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=batch_bytes,
        )
        return reader.options(**options).load(self.create().path)
