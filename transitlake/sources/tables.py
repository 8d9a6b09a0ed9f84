"""Reading and writing feed tables.

Tables are folders in a columnar format (Parquet by default). A write replaces
the table's contents. ``write_table`` refuses a schema that differs from the
stored one, because a silent schema change breaks every reader downstream;
``replace_table`` is the explicit way to change it. Neither ever writes to a
path the DataFrame is reading from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the file system that Spark reads it from."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The schema of the table stored at ``path``, or None when there is none."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def _check_not_reading(df: DataFrame, path: str) -> None:
    target = path.rstrip("/") + "/"
    for f in df.inputFiles():
        if f.split(":", 1)[-1].lstrip("/").startswith(target.split(":", 1)[-1].lstrip("/")):
            raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", allow_schema_change: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Replace a table's contents.

    Raises ``ValueError`` and leaves the stored data untouched when a table
    with a different schema is already stored there, unless
    ``allow_schema_change`` is set.
    """
    _check_not_reading(df, path)
    if not allow_schema_change:
        old = stored_schema(df.sparkSession, path, fmt)
        if old is not None and [(f.name, f.dataType) for f in old.fields] != [
            (f.name, f.dataType) for f in df.schema.fields
        ]:
            raise ValueError(f"schema of {path} would change from {old.simpleString()} to {df.schema.simpleString()}")
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's contents and schema."""
    write_table(df, path, fmt, allow_schema_change=True)


def has_archives(spark: SparkSession, path: str) -> bool:
    """Whether a table partitioned by archive has any partition, whose files then tell its schema."""
    return any_match(spark, f"{path}/archive_id=*")


def has_archive_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table partitioned by archive exists and holds any row; an empty one has no schema to infer."""
    return path_exists(spark, path) and not spark.read.schema("archive_id bigint").format(fmt).load(path).isEmpty()


def empty_partitions_without_rows(rows: DataFrame, archive_ids: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Empty the partitions of those archives that have rows stored under ``path`` from an earlier delivery and none now.

    A dynamic overwrite only replaces partitions that get new rows.
    """
    spark = rows.sparkSession
    if not has_archive_rows(spark, path, fmt):
        return
    earlier = spark.read.schema("archive_id bigint").format(fmt).load(path).select("archive_id").distinct()
    emptied = earlier.join(archive_ids, "archive_id", "left_semi").join(rows.select("archive_id"), "archive_id", "left_anti")
    nothing = spark.createDataFrame([], rows.drop("archive_id").schema)
    for r in emptied.toLocalIterator():
        nothing.write.format(fmt).mode("overwrite").save(f"{path}/archive_id={r['archive_id']}")


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The folders of a table partitioned by ``column``: value as written in the folder's name -> path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return {f.getPath().getName().split("=", 1)[1]: f.getPath().toString() for f in found or []}


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder that this run has written its final path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if fs.exists(path(target)) or not fs.rename(path(source), path(target)):
        raise FileExistsError(f"cannot move {source} to {target}")
