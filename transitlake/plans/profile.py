"""Profile tables as delivered, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, blank texts, distinct values, rows of the commonest value, longest text.

    All columns are profiled in one scan: each row is turned into one (column,
    value) pair per column, and equal pairs are counted before the shuffle, so a
    value that fills a column costs one row per task. Blanks and lengths only
    apply to text and are NULL elsewhere. A table without rows has zero counts.
    """
    def as_text(field: T.StructField):
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # Negative zero becomes zero.
        return value.cast("string")

    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), as_text(f).alias("value")) for i, f in enumerate(fields)])
    values = df.select(F.explode(pairs).alias("pair")).groupBy("pair.position", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.trim("value") == ""
    found = values.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_rows"),
        F.max(F.length("value")).cast("bigint").alias("longest"),
    )
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)], "position int, column_name string, is_text boolean")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values", "top_rows")}
    counts["blanks"] = F.when(F.col("is_text"), F.coalesce("blanks", F.lit(0))).alias("blanks")
    return columns.join(found, "position", "left").select(
        F.lit(name).alias("table_name"), "column_name", *counts.values(), F.when(F.col("is_text"), F.col("longest")).alias("longest"))


def profile_feed(feed, tables) -> DataFrame:
    """The profile of every column of the given tables of a feed."""
    parts = [profile_table(feed[t], t) for t in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
