"""Tables addressed by path: create, read in batch, read as a stream, append, count.

The storage format is a parameter.  Parquet is the default and works everywhere; ``delta``
is passed straight to Spark where its connector is installed.  Reads always use the
declared schema, so an empty table reads as zero rows and partition values stay text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saleslake.schemas import BRONZE, BRONZE_EVOLVED, SILVER, SILVER_BY_DAY

_GLOB = re.compile(r"[*?\[\]{}]")

# The folder layout that keeps every day key exact: a key that is a date names its own
# folder, every other key (junk, impossible dates, empty or null) shares one folder, and the key itself is
# stored in the data files.
DAY_FOLDER = "day_folder"
OTHER_DAYS = "other"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def day_folder(sale_day: Column | str = "sale_day") -> Column:
    """The folder of a day key: the key when it is a date as ``yyyy-MM-dd``, else the shared folder."""
    c = F.col(sale_day) if isinstance(sale_day, str) else sale_day
    dated = c.rlike(DATE_SHAPE) & c.try_cast("date").isNotNull() & (c >= "0001-01-01")
    return F.when(dated, c).otherwise(F.lit(OTHER_DAYS))


def _is_date(day: str) -> bool:
    """The same rule for a single key."""
    try:
        return bool(re.match(DATE_SHAPE, day) and date.fromisoformat(day))
    except ValueError:
        return False


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder or a glob.  A table stored as one file (``x.parquet``)
    is turned into a glob that matches exactly that file.
    """
    if _GLOB.search(path) or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_written(spark: SparkSession, path: str) -> bool:
    """True when the folder holds the commit log of a streaming sink."""
    log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    return log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log)


def restore_day(df: DataFrame) -> DataFrame:
    """Undo the one lossy step of a day-partitioned write.

    Partition folders cannot tell an empty day key from a missing one: both come back as
    null.  A day key is cut from ``sold_at``, and it is empty exactly when ``sold_at`` is
    empty, so a null key beside an empty ``sold_at`` is read back as the empty key.  Any
    other null key (a row whose key really is null) stays null.
    """
    if "sale_day" not in df.columns or "sold_at" not in df.columns:
        return df
    lost = F.col("sale_day").isNull() & (F.col("sold_at") == F.lit(""))
    fixed: Column = F.when(lost, F.lit("")).otherwise(F.col("sale_day"))
    return df.withColumn("sale_day", fixed)


@dataclass(frozen=True)
class Table:
    """A table at a path, with its declared schema, format and partition columns."""

    path: str
    schema: T.StructType
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    day_folders: bool = False

    # -- batch ---------------------------------------------------------------------------
    def read(self, spark: SparkSession, days: Sequence[str] | None = None,
             **options: str) -> DataFrame:
        """The committed rows (for a stream's sink: the files its log committed).

        ``days`` keeps only those day keys.  The filter is applied to the partition column
        itself, before empty keys are restored, so only the selected folders are read.
        """
        reader = spark.read.format(self.fmt).options(**options)
        if self.fmt != "delta":
            reader = reader.schema(self._stored_schema())
        df = reader.load(self.path)
        if days is not None:
            df = df.where(self._folders_of(days))
        df = self._declared(df)
        return df.where(F.col("sale_day").isin(list(days))) if days is not None else df

    def _stored_schema(self) -> T.StructType:
        """The schema of the stored rows: the declared one, plus the folder column if any."""
        if not self.day_folders:
            return self.schema
        return T.StructType([*self.schema.fields, T.StructField(DAY_FOLDER, T.StringType())])

    def _folders_of(self, days: Sequence[str]) -> Column:
        """A filter on the partition column alone that keeps the folders of ``days``."""
        if self.day_folders:
            dated = [d for d in days if _is_date(d)]
            folders = dated + ([OTHER_DAYS] if len(dated) < len(days) else [])
            return F.col(DAY_FOLDER).isin(folders)
        wanted = [d for d in days if d]
        keep = F.col("sale_day").isin(wanted)
        if len(wanted) < len(days):
            keep = keep | F.col("sale_day").isNull()
        return keep

    def _stored(self, df: DataFrame) -> DataFrame:
        """Rows as written: with the folder column when the table keeps day folders."""
        return df.withColumn(DAY_FOLDER, day_folder()) if self.day_folders else df

    def _declared(self, df: DataFrame) -> DataFrame:
        """Columns in declared order (partition columns come back last from a scan)."""
        if self.partition_by == ("sale_day",) and not self.day_folders:
            df = restore_day(df)
        return df.select(*self.schema.fieldNames()) if self.fmt != "delta" else df

    def create(self, spark: SparkSession) -> "Table":
        """Create the table empty if it is absent.  Existing data is never overwritten."""
        empty = self._stored(spark.createDataFrame([], self.schema))
        writer = empty.write.format(self.fmt).mode("ignore")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self.path)
        return self

    def append(self, df: DataFrame, merge_schema: bool = False) -> "Table":
        """Append a batch of rows.  New trailing columns are an additive schema change.

        Rows of a partitioned table are first brought together by partition, large ones split,
        so the number of new files follows the data's size and not the number of tasks.

        A file table that a stream has written is refused: readers follow the stream's commit
        log and would never see the new files.
        """
        if self.fmt != "delta" and stream_written(df.sparkSession, self.path):
            raise ValueError(f"{self.path} is written by a stream; batch rows would stay invisible. "
                             "Append them through a stream or to a table of their own")
        rows = self._stored(df)
        if self.partition_by:
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        writer = rows.write.format(self.fmt).mode("append")
        if merge_schema and self.fmt == "delta":
            writer = writer.option("mergeSchema", "true")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self.path)
        return self

    def row_count(self, spark: SparkSession) -> DataFrame:
        """One row, ``rows``: the committed row count.  A missing table raises."""
        return self.read(spark).agg(F.count(F.lit(1)).alias("rows"))

    # -- streaming -----------------------------------------------------------------------
    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Existing rows, then every later append, as a streaming DataFrame."""
        reader = spark.readStream.format(self.fmt).options(**options)
        if self.fmt != "delta":
            reader = reader.schema(self._stored_schema())
        return self._declared(reader.load(stream_path(self.path)))

    def append_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
        """Start a query that appends each micro-batch; the checkpoint makes it exactly-once."""
        writer = (self._stored(df).writeStream.format(self.fmt).outputMode("append")
                  .option("checkpointLocation", checkpoint))
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if trigger:
            writer = writer.trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start(self.path)


def bronze_table(path: str, fmt: str = "parquet", evolved: bool = False,
                 day_folders: bool = False) -> Table:
    """Bronze: one row per message, partitioned by the day key.

    With ``day_folders`` the partition column is ``day_folder`` instead: keys that are
    dates get their own folder and all others share one, so junk keys cannot multiply
    folders, and the exact key is kept in the data files.
    """
    schema = BRONZE_EVOLVED if evolved else BRONZE
    if day_folders:
        return Table(path, schema, fmt, (DAY_FOLDER,), day_folders=True)
    return Table(path, schema, fmt, ("sale_day",))


def silver_table(path: str, fmt: str = "parquet", by_day: bool = False) -> Table:
    """Silver: one row per customer window; ``by_day`` keeps one folder per UTC day."""
    if by_day:
        return Table(path, SILVER_BY_DAY, fmt, ("window_day",))
    return Table(path, SILVER, fmt)
