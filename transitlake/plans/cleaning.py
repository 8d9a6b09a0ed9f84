"""Turn raw feed tables into CLEAN tables.

Every cleaner runs the same three steps in one plan, driven by its
``TableSpec``:

1. normalise: coerce each column to its CLEAN type with lenient parsers and
   apply the text normalisers;
2. validate: drop rows with a NULL required column or a failed check (the
   first failure is the row's quarantine reason);
3. deduplicate: keep one row per key, the smallest by the remaining columns
   (ascending, NULLs last), or one row per distinct whole row.

Validation comes before deduplication, so a valid row always survives a
conflicting invalid one, and the result does not depend on input order or on
the number of partitions. Each cleaner costs one shuffle, on its key, or on the
part of the key whose rows the spec keeps together.

``scope`` names extra columns (for example an archive id) that are carried
through and prepended to every key, so many feeds are cleaned side by side in
one job, each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.columns import coerce
from transitlake.operators.core import ABSENT, dedup_by_key, gather_rows
from transitlake.plans.specs import SPECS, TableSpec

REJECT = "__reject_reason"


def _dtype(name: str) -> T.DataType:
    return {
        "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
        "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    }[name]


def normalise(df: DataFrame, spec: TableSpec, scope: Sequence[str] = ()) -> DataFrame:
    """Coerce to the CLEAN types, add absent columns as typed NULL, normalise text.

    Columns not in the spec pass through after the spec's columns; the spec's
    dropped columns are removed.
    """
    src = {f.name: f.dataType for f in df.schema.fields}
    absent = [c for c in spec.required if c not in src]
    if absent:
        raise ValueError(f"required columns are absent: {', '.join(absent)}; the table has {', '.join(df.columns)}")
    cols: list[Column] = [F.col(c) for c in scope]
    for name, dtype in spec.columns:
        target = _dtype(dtype)
        fn = spec.normalise.get(name)
        if name in src:
            c = coerce(F.col(name), src[name], target)
            cols.append((fn(c) if fn else c).alias(name))
        else:
            # Marked, so that document ids are made as if the column weren't there.
            cols.append(F.lit(None).cast(target).alias(name, metadata={ABSENT: True}))
    known = set(spec.names) | set(spec.drop) | set(scope)
    cols += [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols)


def reject_reason(spec: TableSpec) -> Column:
    """The first failing check of a normalised row, or NULL when it is valid."""
    reasons: list[Column] = []
    if spec.required:
        any_null = F.lit(False)
        for c in spec.required:
            any_null = any_null | F.col(c).isNull()
        reasons.append(F.when(any_null, F.lit("null_key")))
    for reason, check in spec.checks:
        reasons.append(F.when(~F.coalesce(check(), F.lit(False)), F.lit(reason)))
    if not reasons:
        return F.lit(None).cast("string")
    return F.coalesce(*reasons)


def validated(df: DataFrame, spec: TableSpec, scope: Sequence[str] = ()) -> DataFrame:
    """Normalised rows that pass every check, before deduplication."""
    return normalise(df, spec, scope).filter(reject_reason(spec).isNull())


def deduplicate(df: DataFrame, spec: TableSpec, scope: Sequence[str] = ()) -> DataFrame:
    """One row per key (smallest remaining columns first) or per distinct row."""
    if spec.key is None:
        return df.distinct()
    if spec.together:
        df = gather_rows(df, list(scope) + list(spec.together))
    return dedup_by_key(df, list(scope) + list(spec.key))


def clean_table(df: DataFrame, spec: TableSpec | str, scope: Sequence[str] = ()) -> DataFrame:
    """Normalise, validate and deduplicate one raw table."""
    spec = SPECS[spec] if isinstance(spec, str) else spec
    return deduplicate(validated(df, spec, scope), spec, scope)


def rejected_rows(df: DataFrame, spec: TableSpec | str, scope: Sequence[str] = ()) -> DataFrame:
    """Raw rows a cleaner rejects, as delivered, with a ``reason`` column.

    Rows lost only to deduplication are not rejects.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    raw_cols = [c for c in df.columns if c not in scope]
    raw = df.select(*scope, F.struct(*[F.col(c) for c in raw_cols]).alias("__raw"), *raw_cols)
    checked = normalise(raw, spec, list(scope) + ["__raw"]).withColumn("reason", reject_reason(spec))
    return checked.filter(F.col("reason").isNotNull()).select(*scope, "__raw.*", "reason")


def keep_basic_route_types(routes: DataFrame) -> DataFrame:
    """Opt-in rule: keep cleaned routes whose type is 0-7, 11 or 12."""
    return routes.filter(F.col("route_type").isin(0, 1, 2, 3, 4, 5, 6, 7, 11, 12))


def keep_basic_transfer_types(transfers: DataFrame) -> DataFrame:
    """Opt-in rule: keep cleaned transfers whose type is 0 to 3."""
    return transfers.filter(F.col("transfer_type").isin(0, 1, 2, 3))


def fill_stop_defaults(stops: DataFrame) -> DataFrame:
    """Opt-in rule: fill NULL stop code, zone and URL with fixed defaults."""
    return stops.withColumns({
        "stop_code": F.coalesce(F.col("stop_code"), F.lit("UNKNOWN")),
        "zone_id": F.coalesce(F.col("zone_id"), F.lit("NA")),
        "stop_url": F.coalesce(F.col("stop_url"), F.lit("")),
    })


def duplicate_keys(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Keys held by two or more valid rows: ``(key_value, rows, distinct_rows)``.

    Two aggregations: exact repeats collapse map-side first, then each key's
    distinct rows are counted. ``key_value`` joins the key values by ':'.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    assert spec.key is not None
    rows = validated(df, spec)
    cols = rows.columns
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    key_text = (
        F.col(spec.key[0]).cast("string")
        if len(spec.key) == 1
        else F.concat_ws(":", *[F.col(k).cast("string") for k in spec.key])
    )
    return (
        per_row.groupBy(*spec.key)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
        .select(key_text.alias("key_value"), "rows", "distinct_rows")
    )
