"""Tables that a stream appends to while their days are merged or corrected in place.

A table is a folder with three parts:

* ``batches/batch=N/<day>``: what micro-batch N added.  Streams on the table follow these folders.
* ``days/<day>/<N>-<revision>``: the whole of one day as rewritten after batch N.  For a reader it
  replaces that day's share of batches 0 to N.
* ``attempts``: writes at work or broken off.  Nobody reads them.

Every write goes to ``attempts`` first and is then put in place by renaming one folder, so readers
see all of it or nothing, and a repeated micro-batch finds its folder and is skipped.  This needs
a file system with atomic renames, such as HDFS.  Rewritten batches stay where they are for streams
that have yet to read them; remove them by age once all streams are past them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saleslake.schemas import BRONZE, SILVER
from saleslake.sources.tables import DAY_FOLDER, day_folder

# Merged days are cut into files of about this size.
FILE_BYTES = 128 << 20


class Folders:
    """The few file system calls that Spark's own readers and writers do not offer."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(f.getPath().getName() for f in self._fs.listStatus(self._path(path)))

    def put(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise RuntimeError(f"{target} was written by someone else at the same time; run the job again")


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` with one folder per day; ``day`` names a row's folder as text."""

    path: str
    schema: T.StructType
    day: Callable[[], Column]
    partition_by: tuple[str, ...] = ()

    def create(self, spark: SparkSession) -> BatchTable:
        """Create the table without rows if it is absent."""
        folders = Folders(spark, self.path)
        if not folders.exists(f"{self.path}/batches"):
            self._write(spark.createDataFrame([], self.schema), f"{self.path}/batches/batch=-1")
        return self

    def _write(self, rows: DataFrame, target: str) -> None:
        attempt = f"{self.path}/attempts/{uuid.uuid4().hex}"
        rows.withColumn(DAY_FOLDER, self.day()).write.partitionBy(DAY_FOLDER).parquet(attempt)
        Folders(rows.sparkSession, self.path).put(attempt, target)

    # -- streams -------------------------------------------------------------------------
    def append_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
        """Start a query that adds each micro-batch once, even if it is repeated after a failure.

        Batches are told apart by their number, so a table has one checkpoint for life; another one
        is refused.
        """
        spark = df.sparkSession
        if self.last_batch(spark) >= 0 and not Folders(spark, checkpoint).exists(checkpoint):
            raise ValueError(f"{self.path} is fed from another checkpoint than {checkpoint}")

        def add(rows: DataFrame, batch: int) -> None:
            target = f"{self.path}/batches/batch={batch}"
            if not Folders(rows.sparkSession, self.path).exists(target):
                self._write(rows, target)

        writer = df.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**trigger) if trigger else writer
        return (writer.queryName(query_name) if query_name else writer).start()

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Every appended row once, existing ones first, whatever is merged or corrected meanwhile."""
        return (spark.readStream.schema(self._appended()).options(**options).parquet(f"{self.path}/batches")
                .select(*self.schema.fieldNames()))

    # -- readers -------------------------------------------------------------------------
    def read(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood after batch ``last``."""
        return self._scan(spark, *self.schema.fieldNames(), last=last)

    def files(self, spark: SparkSession) -> DataFrame:
        """Per ``day_folder``, the data files that a reader opens, their size and their newest batch."""
        file = F.struct("_metadata.file_path", "_metadata.file_size")
        return (self._scan(spark, DAY_FOLDER, "batch", file.alias("file")).distinct()
                .groupBy(DAY_FOLDER).agg(F.count("*").alias("files"), F.sum("file.file_size").alias("bytes"),
                                         F.max("batch").alias("newest")))

    def added(self, spark: SparkSession, after: int, last: int) -> DataFrame:
        """The rows that the batches behind ``after`` up to ``last`` added; no other batch is opened."""
        rows = spark.read.schema(self._appended()).parquet(f"{self.path}/batches")
        return rows.where((F.col("batch") > after) & (F.col("batch") <= last)).select(*self.schema.fieldNames())

    def revision(self, spark: SparkSession) -> int:
        """How many days have been rewritten so far; it grows whenever rows may have been corrected."""
        folders = Folders(spark, self.path)
        return sum(len(folders.names(f"{self.path}/days/{day}")) for day in folders.names(f"{self.path}/days"))

    def _scan(self, spark: SparkSession, *columns: str | Column, last: int | None = None) -> DataFrame:
        """Columns of the current rows; ``batch`` is null for rows of rewritten days."""
        folders = Folders(spark, self.path)
        current = {day: folders.names(f"{self.path}/days/{day}")[-1] for day in folders.names(f"{self.path}/days")}
        added = spark.read.schema(self._appended()).parquet(f"{self.path}/batches")
        if last is not None:
            added = added.where(F.col("batch") <= last)
        if not current:
            return added.select(*columns)
        # Only folder names are compared, so replaced folders are never opened.
        covered = F.create_map(*[F.lit(x) for day, name in current.items()
                                 for x in (day.split("=", 1)[1], int(name.split("-")[0]))])
        later = added.where(F.coalesce(F.col("batch") > covered[F.col(DAY_FOLDER)], F.lit(True)))
        rewritten = (spark.read.schema(self.schema)
                     .parquet(*[f"{self.path}/days/{day}/{name}" for day, name in current.items()])
                     .withColumn("batch", F.lit(None).cast("long")).withColumn(DAY_FOLDER, self.day()))
        return later.select(*columns).unionByName(rewritten.select(*columns))

    def _appended(self) -> T.StructType:
        return T.StructType([*self.schema, T.StructField("batch", T.LongType()),
                             T.StructField(DAY_FOLDER, T.StringType())])

    # -- rewriting -----------------------------------------------------------------------
    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch of the table (-1 if it has none)."""
        names = Folders(spark, self.path).names(f"{self.path}/batches")
        return max(int(name.split("=")[1]) for name in names if name.startswith("batch="))

    def replace_days(self, rows: DataFrame, last: int) -> None:
        """Put ``rows`` in place of all rows that their days hold up to batch ``last``.

        Each day changes at once.  If the job breaks off between two days, both are complete, one
        as before and one rewritten; running it again rewrites the rest.
        """
        spark = rows.sparkSession
        folders = Folders(spark, self.path)
        attempt = f"{self.path}/attempts/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).withColumn(DAY_FOLDER, self.day()) \
            .write.partitionBy(DAY_FOLDER).parquet(attempt)
        for day in folders.names(attempt):
            if day.startswith(DAY_FOLDER):
                revision = len(folders.names(f"{self.path}/days/{day}"))
                folders.put(f"{attempt}/{day}", f"{self.path}/days/{day}/{last:012d}-{revision:06d}")

    def merge(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> None:
        """Merge the files of each day that batches were added to since it was last rewritten.

        A day ends with one file per ``file_bytes``, at least one.  Days with nothing new, or with a
        single file, are left alone, so merging again changes nothing.
        """
        last = self.last_batch(spark)
        days = self.files(spark).where(F.col("newest").isNotNull() & (F.col("files") > 1)).collect()
        if not days:
            return
        parts = F.create_map(*[F.lit(x) for d in days for x in (d.day_folder, -(-d.bytes // file_bytes))])
        names = self.schema.fieldNames()
        rows = (self._scan(spark, *names, DAY_FOLDER, last=last)
                .where(F.col(DAY_FOLDER).isin([d.day_folder for d in days])))
        # Rows are dealt by their content, so a task that runs twice deals them alike.
        part = F.pmod(F.xxhash64(*names), parts[F.col(DAY_FOLDER)])
        self.replace_days(rows.repartition(DAY_FOLDER, part), last)


def bronze_batches(path: str) -> BatchTable:
    """Bronze with one folder per date and one for all other day keys, whose days can be merged."""
    return BatchTable(path, BRONZE, day_folder)


def silver_batches(path: str) -> BatchTable:
    """Silver with one folder per UTC day, whose days can be corrected."""
    return BatchTable(path, SILVER, lambda: F.to_date("window_start").cast("string"))
