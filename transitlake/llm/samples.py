"""Bounded, repeatable samples of rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def fitting_rows(docs: DataFrame, rows: int, longest: int, columns: list[str], labels: DataFrame | None = None) -> list:
    """At most ``rows`` documents of 1 to ``longest`` characters, chosen by a hash of their text.

    Exact copies share a hash and would crowd out others, so each text counts once,
    with the commonest values of its other ``columns``, or the smallest of these.
    ``labels`` are joined by doc_id: ids and hashes first, texts only once chosen.
    """
    texts = docs.where(F.length("text").between(1, longest)).withColumn("__h", F.xxhash64("text"))

    def labelled(some: DataFrame) -> DataFrame:
        return some if labels is None else some.join(labels, "doc_id")

    # Hashes alone find the limit, so that tasks send few bytes to the driver whatever their number.
    hashes = texts.select("__h") if labels is None else labelled(texts.select("doc_id", "__h"))
    lowest = hashes.select("__h").distinct().orderBy("__h").limit(rows).agg(F.max("__h")).first()[0]
    if lowest is None:
        return []
    counted = labelled(texts.where(F.col("__h") <= lowest)).groupBy("__h", *columns).agg(F.count("*").alias("__n"))
    best = F.min_by(F.struct(*columns), F.struct(-F.col("__n"), *columns)).alias("row")
    return counted.groupBy("__h").agg(best).orderBy("__h").select("row.*").collect()
