"""Generic DataFrame operators shared by the cleaners and the timetable queries.

All of them are lazy transformations: they return a new DataFrame and leave the
physical plan to Catalyst. Keyed operators take lists of column names, so the
same code serves one feed or many feeds side by side (add the feed's id to the
key).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import key_hash


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    if not cols:
        return df
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_in_domain(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose column is one of ``values``; NULL is dropped."""
    return df.filter(F.col(col).isin(list(values)))


def keep_in_range(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Keep rows inside inclusive per-column bounds; NULL and NaN are dropped."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return df.filter(cond)


def keep_ordered_pair(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """Keep rows with ``hi >= lo``; a NULL on either side drops the row."""
    return df.filter(F.col(hi) >= F.col(lo))


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive match of one column against one literal.

    The literal is cast to the column's type, never the column to the
    literal's, so the filter still reaches the Parquet scan.
    """
    dtype = df.schema[col].dataType
    return df.filter(F.col(col) == F.lit(value).try_cast(dtype))


def where_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Unanchored regular-expression search ignoring case with Unicode folding."""
    return df.filter(F.col(col).rlike("(?iu)" + pattern))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; absent ones are ignored."""
    return df.drop(*cols)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Make column names safe for a document store.

    Each '.' becomes '_' and leading '$' are removed. Two columns that end up
    with one name raise ``ValueError`` instead of silently overwriting.
    """
    names = [c.replace(".", "_").lstrip("$") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after sanitising: {names}")
    return df.toDF(*names)


def where_key_in(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in ``keys``, each row once (a left semi join)."""
    return df.join(keys.select(*on), list(on), "left_semi")


def lookup_join(facts: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join of facts to a dimension unique on ``on``.

    Repeated fact keys repeat, unmatched facts vanish. The join strategy is
    left to the planner: adaptive execution broadcasts the dimension only when
    its measured size is under the session's broadcast threshold.
    """
    return facts.join(dim, list(on), "inner")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows as ``(table_name, rows)``, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows; NULLs compare equal."""
    return df.distinct()


def smallest_first(cols: Sequence[str]) -> list[Column]:
    """Ascending order over ``cols`` with NULLs last (text compares by code point)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order`` (default: all other
    columns in schema order), ascending, NULLs last. NULL keys form one group.

    Planned as ``row_number() == 1`` over a window. Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one row
    per map task before it is exchanged.
    """
    keys = list(keys)
    if order is None:
        order = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*smallest_first(order))
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def gather_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The distinct rows, with all rows of one value of ``by`` in one partition.

    Repeated rows are dropped before the shuffle, so they can't burden one task,
    and rows that travel as one list per value need not repeat it. For values
    with a bounded number of different rows.
    """
    rest = [c for c in df.columns if c not in by]
    lists = df.groupBy(*by).agg(F.collect_set(F.struct(*rest)).alias("__rows"))
    return lists.select(*by, F.inline("__rows")).select(*df.columns)


def row_hash(df: DataFrame) -> Column:
    """Document id over every column in schema order (for tables without a key)."""
    return key_hash(*df.columns)


#: Column metadata that marks a column which the delivered table lacked.
ABSENT = "absent"


def lacks_any(df: DataFrame, columns: Sequence[str]) -> bool:
    """Whether a column is missing from ``df``, or was added as NULL because the delivered table lacked it."""
    return any(c not in df.columns or df.schema[c].metadata.get(ABSENT) for c in columns)


def add_id(df: DataFrame, id_key: Sequence[str] | None, name: str = "_id") -> DataFrame:
    """Add the deterministic document id computed from ``id_key``.

    When the key is empty or any key column is absent, all columns in schema
    order are hashed instead.
    """
    cols = list(id_key or [])
    if not cols or lacks_any(df, cols):
        return df.withColumn(name, row_hash(df))
    return df.withColumn(name, key_hash(*cols))


def collapse_by_id(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """Leave one document per id: the smallest by its other columns."""
    return dedup_by_key(df, [id_col])


def expose_id(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """Replace a document's ``_id`` with a text ``id`` placed first."""
    rest = [c for c in df.columns if c != id_col]
    return df.select(F.col(id_col).cast("string").alias("id"), *rest)


def sort_by_sequence(df: DataFrame, col: str, ties: Sequence[str] = ()) -> DataFrame:
    """Ascending numeric sort on ``col`` (2 before 10), then ``ties``."""
    return df.orderBy(F.col(col).asc_nulls_last(), *smallest_first(ties))


def normalize_limit(n: int) -> int | None:
    """A limit of 0 means all rows and a negative one its absolute value."""
    if n == 0:
        return None
    return abs(int(n))


def take_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as one top-k per partition."""
    ordered = df.orderBy(*smallest_first(order))
    lim = normalize_limit(n)
    return ordered if lim is None else ordered.limit(lim)


def first_match(df: DataFrame, col: str, value, order: Sequence[str]) -> DataFrame:
    """At most one row whose ``col`` equals ``value``."""
    return take_rows(where_equals(df, col, value), 1, order)


def raise_if_empty(df: DataFrame, what: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``LookupError`` when it has no rows.

    Runs one cheap job (a limit-1 probe); only strict lookups call it.
    """
    if df.isEmpty():
        raise LookupError(f"not found: {what}")
    return df
