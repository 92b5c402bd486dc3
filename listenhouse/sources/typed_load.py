"""Typed loads of compacted JSON records into the staging tables.

Events load **by path list**: the i-th JSON path fills the i-th ``log_data`` column.
Songs load **by name**: each ``song_data`` column takes the key spelled exactly like
it. Both loads coerce alike, by the JSON type of each value:

* a missing key or JSON ``null`` gives NULL and never fails;
* text columns keep strings as they are and take whole numbers as their decimal
  text (``26`` gives ``'26'``); booleans, objects, arrays and numbers with a
  fraction fail, as does text over the column's byte limit (UTF-8);
* integer columns take numbers with a zero fraction (``1764550327093.0``) within
  32 or 64 bits; anything else fails;
* decimal columns take any number, rounded half away from zero to their scale, and
  fail when the rounded value does not fit their precision.

A record with any failing value is left out of the load and listed with the first
failing column instead, so loaded rows and rejects together cover every record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenhouse import schemas

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


@dataclass(frozen=True)
class ColumnRule:
    """Where a staging column's value comes from and what it accepts."""

    name: str
    path: str
    data_type: T.DataType
    max_bytes: int | None = None


def event_rules(paths: list[str] | tuple[str, ...] = schemas.DEFAULT_EVENT_PATHS) -> list[ColumnRule]:
    """Rules for ``log_data``: column i takes JSON path i."""
    fields = schemas.LOG_DATA.fields
    if len(paths) != len(fields):
        raise ValueError(f"expected {len(fields)} JSON paths, got {len(paths)}")
    return [
        ColumnRule(
            f.name,
            p,
            f.dataType,
            (schemas.GENDER_BYTES if f.name == "gender" else schemas.STRING_BYTES)
            if isinstance(f.dataType, T.StringType)
            else None,
        )
        for f, p in zip(fields, paths)
    ]


def song_rules() -> list[ColumnRule]:
    """Rules for ``song_data``: each column takes the key of its own name."""
    return [
        ColumnRule(
            f.name,
            f"$['{f.name}']",
            f.dataType,
            schemas.STRING_BYTES if isinstance(f.dataType, T.StringType) else None,
        )
        for f in schemas.SONG_DATA.fields
    ]


def event_paths_from_table(paths: DataFrame) -> list[str]:
    """JSON paths in position order from a ``(position, json_path)`` table.

    The table has one row per staging column, so at most that many rows (plus one,
    to detect a surplus) are brought to the driver.
    """
    expected = len(schemas.LOG_DATA.fields)
    rows = paths.select("position", "json_path").orderBy("position").limit(expected + 1).collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, expected + 1)):
        raise ValueError(f"event paths must cover positions 1..{expected} once each, got {positions}")
    return [r["json_path"] for r in rows]


def _extract(i: int, rule: ColumnRule) -> Column:
    """The JSON value at the rule's path (SQL NULL when the key is missing)."""
    return F.variant_get(F.col("_rec"), rule.path, "variant").alias(f"_x{i}")


def _describe(i: int, rule: ColumnRule) -> list[Column]:
    """The JSON type of column ``i``'s value, and only the forms its type rule reads."""
    x = F.col(f"_x{i}")
    kind = F.schema_of_variant(x)
    integral = kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL")
    floating = kind.isin("DOUBLE", "FLOAT")
    out = [kind.alias(f"_k{i}")]
    if isinstance(rule.data_type, T.DecimalType):
        out.append(F.when(integral | floating, F.try_variant_get(x, "$", rule.data_type.simpleString())).alias(f"_t{i}"))
        out.append(F.lit(None).cast("double").alias(f"_d{i}"))
        return out
    wants_text = (kind == "STRING") | integral if isinstance(rule.data_type, T.StringType) else integral
    out.append(F.when(wants_text, F.try_variant_get(x, "$", "string")).alias(f"_t{i}"))
    # Floating-point JSON values are rare; their double form is only read for them.
    out.append(F.when(floating, F.try_variant_get(x, "$", "double")).alias(f"_d{i}"))
    return out


def _coerce(i: int, rule: ColumnRule) -> tuple[Column, Column]:
    """``(value, fails)`` for column ``i`` from its extracted and described forms."""
    x, kind, text, as_double = F.col(f"_x{i}"), F.col(f"_k{i}"), F.col(f"_t{i}"), F.col(f"_d{i}")
    # Parsed decimals carry no trailing zeros, so scale 0 means a whole number.
    whole = kind.isin(*_INTEGRAL) | (kind.startswith("DECIMAL") & kind.endswith(",0)"))
    floating = kind.isin("DOUBLE", "FLOAT")
    whole_float = (
        floating & (as_double == F.floor(as_double)) & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18))
    )
    # Beyond 64 bits every floating-point number is whole.
    huge = floating & (F.abs(as_double) >= F.lit(9.2e18)) & (F.abs(as_double) < F.lit(float("inf")))
    present = x.isNotNull() & (kind != "VOID")
    dt = rule.data_type
    if isinstance(dt, T.StringType):
        value = (
            F.when((kind == "STRING") | whole, text)
            .when(whole_float, as_double.cast("decimal(38,0)").cast("string"))
            .when(huge, F.format_string("%.0f", as_double))
        )
        fails = present & (value.isNull() | (F.octet_length(value) > F.lit(rule.max_bytes or 1 << 30)))
    elif isinstance(dt, (T.IntegerType, T.LongType)):
        target = dt.simpleString()
        value = F.when(whole, text.try_cast(target)).when(whole_float, as_double.try_cast(target))
        fails = present & value.isNull()
    elif isinstance(dt, T.DecimalType):
        value = text
        fails = present & value.isNull()
    else:
        raise TypeError(f"no load rule for {dt}")
    return value.cast(dt), fails


def typed_records(df: DataFrame, record_col: str, rules: list[ColumnRule]) -> DataFrame:
    """Add one typed column per rule and ``_bad_column``, the first failing column.

    ``record_col`` holds JSON text or a parsed variant; other columns pass through.
    The work is split into layers (extract, describe, coerce) so that each value is
    looked up once and every generated function stays small.
    """
    src = F.col(record_col)
    v = src if isinstance(df.schema[record_col].dataType, T.VariantType) else F.parse_json(src)
    keep = df.columns
    n = range(len(rules))
    step = df.withColumn("_rec", v)
    step = step.select(*keep, *[_extract(i, r) for i, r in enumerate(rules)])
    step = step.select(*keep, *[f"_x{i}" for i in n], *[c for i, r in enumerate(rules) for c in _describe(i, r)])
    values, failures = [], []
    for i, r in enumerate(rules):
        val, bad = _coerce(i, r)
        values.append(val.alias(r.name))
        failures.append(F.when(bad, F.lit(r.name)).alias(f"_f{i}"))
    step = step.select(*keep, *values, *failures)
    row = F.struct(
        *[F.col(c) for c in keep],
        *[F.col(r.name) for r in rules],
        F.coalesce(*[F.col(f"_f{i}") for i in n]).alias("_bad_column"),
    )
    # One typed row per record behind a generator: filters on _bad_column stay above
    # it instead of being inlined into the scan stage as one oversized condition.
    return step.select(F.inline(F.array(row)))


def load_records(records: DataFrame, rules: list[ColumnRule], record_col: str = "record") -> DataFrame:
    """Records that load cleanly, as the staging columns in order."""
    typed = typed_records(records, record_col, rules)
    return typed.where(F.col("_bad_column").isNull()).select(*[r.name for r in rules])


def load_rejects(records: DataFrame, rules: list[ColumnRule], keys: list[str], record_col: str = "record") -> DataFrame:
    """``keys`` plus ``column_name`` for every record with a failing value."""
    typed = typed_records(records, record_col, rules)
    return typed.where(F.col("_bad_column").isNotNull()).select(*keys, F.col("_bad_column").alias("column_name"))
