"""Parquet tables: reading releases, standardising names and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborlens.functions.dates import as_timestamp
from laborlens.settings import DATE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_release(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A release by table name, or by path if the name has a slash, with standard column names."""
    return standardize_columns(spark.read.parquet(name) if "/" in name else read_table(spark, data_dir, name))


def read_parquet_nanos(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read Parquet whose ``columns`` hold nanosecond timestamps (as pandas writes them).

    Spark reads such columns only as raw 64-bit nanosecond counts; they are
    turned into ``timestamp_ntz`` at microsecond precision by adding the
    elapsed time to the epoch, which does not depend on the session time zone.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    day = 86_400_000_000

    def to_ntz(c: str):
        micros = F.floor(F.col(c) / F.lit(1000)).cast("long")
        days = F.floor(micros / F.lit(day)).cast("int")
        rest = (micros - days.cast("long") * F.lit(day)).cast("decimal(18,6)") / F.lit(1_000_000)
        return epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)

    return df.withColumns({c: to_ntz(c) for c in columns if c in df.columns})


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of arriving files.

    A table stored as a folder streams its files; a table stored as a single
    file streams that file from its parent folder.  A micro-batch takes
    ``files_per_trigger`` files or, with ``bytes_per_trigger``, as many waiting
    files as fit into that size, and at least one.
    """
    path = table_path(data_dir, name)
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, on any storage that Hadoop supports."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def standard_name(name: str) -> str:
    """A column name stripped and upper-cased; inner spaces stay."""
    return name.strip().upper()


def standardize_columns(df: DataFrame) -> DataFrame:
    """Strip and upper-case every column name; two names that collide raise."""
    names = [standard_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after standardising: {dupes}")
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def coerce_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Turn whichever date fields exist into timestamp_ntz; bad text becomes NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    if not present:
        return df
    return df.withColumns({c: as_timestamp(c, types[c]) for c in present})


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "error") -> None:
    """Write a Snappy Parquet table; by default the path must not exist yet."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by=None, min_files: int | None = None
) -> DataFrame:
    """Write a table and return it read back, cutting the lineage at the write.

    With ``min_files``, a table computed in fewer partitions is spread
    round-robin over that many files first, so later jobs reading it get that
    many scan tasks; a table with enough partitions is written as it is.
    """
    if min_files and df.rdd.getNumPartitions() < min_files:
        df = df.repartition(min_files)
    write_parquet(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)
