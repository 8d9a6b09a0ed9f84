"""A feed: the eleven tables of one timetable, raw or cleaned.

``Feed`` maps table names to DataFrames and builds each one on first use, so a
query only scans the tables it reads. ``Feed.cleaned()`` applies every cleaner
lazily, and Catalyst sees the cleaning and the query as one plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans.cleaning import clean_table
from transitlake.plans.specs import FEED_TABLES, SPECS


class Feed:
    def __init__(self, load: Callable[[str], DataFrame], tables=FEED_TABLES, is_clean: bool = False):
        self._load = load
        self._tables = tuple(tables)
        self._built: dict[str, DataFrame] = {}
        self.is_clean = is_clean

    @classmethod
    def read_raw(cls, spark: SparkSession, root: str, tables=FEED_TABLES, fmt: str = "parquet") -> Feed:
        """Raw tables stored as ``<root>/<table>.<fmt>``."""
        return cls(lambda t: spark.read.format(fmt).load(f"{root}/{t}.{fmt}"), tables)

    @classmethod
    def read_clean(cls, spark: SparkSession, root: str, tables=FEED_TABLES, fmt: str = "parquet") -> Feed:
        """CLEAN tables stored as ``<root>/<table>`` folders."""
        return cls(lambda t: spark.read.format(fmt).load(f"{root}/{t}"), tables, is_clean=True)

    @classmethod
    def of(cls, tables: dict[str, DataFrame], is_clean: bool = False) -> Feed:
        """A feed over DataFrames already at hand."""
        return cls(tables.__getitem__, tuple(tables), is_clean)

    def cleaned(self) -> Feed:
        """The same feed with every cleaner applied (lazily)."""
        if self.is_clean:
            return self
        return Feed(lambda t: clean_table(self[t], SPECS[t]), self._tables, is_clean=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._load(name)
        return self._built[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    def names(self) -> list[str]:
        return list(self._tables)


def clean_feed_from(spark: SparkSession, raw_root: str) -> Feed:
    """The cleaned feed of raw tables stored as ``<raw_root>/<table>.parquet``."""
    return Feed.read_raw(spark, raw_root).cleaned()
