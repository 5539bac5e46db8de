"""Projection and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType, StructType

from furrow.functions.expressions import trim_spaces

# Quality flags in declared order, each with its fixed cleaning note.
FLAG_ORDER = ["clean", "outlier", "zero_yield", "extreme_value"]
FLAG_NOTES = {
    "clean": "Clean data",
    "outlier": "Negative yield - data error",
    "zero_yield": "Zero yield - investigate crop failure or data entry error",
    "extreme_value": "Extreme yield value - requires validation",
}

# Characters deleted from a header after spaces became underscores.
HEADER_DELETED = "()/%"


def select_columns(
    df: DataFrame, names: Sequence[str] | None = None, kind: str | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Project by name, or by type class (``kind="numeric"`` or ``"string"``), keeping table order."""
    if names is not None:
        return df.select(*names)
    return df.select(*columns_of_kind(df, kind, exclude))


def columns_of_kind(df: DataFrame, kind: str | None, exclude: Sequence[str] = ()) -> list[str]:
    wanted = {"numeric": NumericType, "string": StringType}.get(kind)
    if wanted is None:
        raise ValueError(f"kind must be 'numeric' or 'string', not {kind!r}")
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in exclude]


def normalize_header(name: str) -> str:
    """Lower-case, each space to ``_``, then delete ``(``, ``)``, ``/`` and ``%``.

    Underscores are inserted before punctuation is deleted and never
    collapsed: ``Total Fat (% Daily Value)`` becomes ``total_fat__daily_value``.
    """
    out = name.lower().replace(" ", "_")
    for ch in HEADER_DELETED:
        out = out.replace(ch, "")
    return out


def header_mapping(columns: Sequence[str]) -> list[tuple[int, str, str]]:
    """``(position, original, normalised)`` per column; raises on a collision."""
    mapping = [(i, c, normalize_header(c)) for i, c in enumerate(columns, 1)]
    seen: dict[str, str] = {}
    for _, original, new in mapping:
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return mapping


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name (fails on a collision)."""
    return df.toDF(*[new for _, _, new in header_mapping(df.columns)])


def trim_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from ``cols``."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def quality_flag(value: str | Column = "yield", upper: float = 1000) -> Column:
    """First match wins: 0 zero_yield, above ``upper`` extreme_value, negative outlier, else clean.

    A NULL value matches no rule and is ``clean``; so is exactly ``upper``.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v == 0, F.lit("zero_yield"))
        .when(v > F.lit(upper), F.lit("extreme_value"))
        .when(v < 0, F.lit("outlier"))
        .otherwise(F.lit("clean"))
    )


def flag_note(flag: str | Column = "data_quality_flag") -> Column:
    f = F.col(flag) if isinstance(flag, str) else flag
    expr = None
    for k, note in FLAG_NOTES.items():
        expr = F.when(f == k, F.lit(note)) if expr is None else expr.when(f == k, F.lit(note))
    return expr


def flag_position(flag: str | Column = "data_quality_flag") -> Column:
    """1-based position of a flag in the declared order (sorts like the ENUM)."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.array_position(F.array(*[F.lit(x) for x in FLAG_ORDER]), f)


def flag_quality(df: DataFrame, value: str = "yield", upper: float = 1000) -> DataFrame:
    """Add ``data_quality_flag`` and ``cleaning_notes`` from ``value``."""
    return df.withColumn("data_quality_flag", quality_flag(value, upper)).withColumn(
        "cleaning_notes", flag_note("data_quality_flag")
    )


def log_transform(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """Natural log of ``value + 1``; NULL at or below -1."""
    v = F.col(value).cast("double")
    return df.withColumn(name or f"log_{value}", F.when(v > -1, F.log1p(v)))


def _conform(c: Column, target: DataType) -> Column:
    """Cast to ``target``; NULL where the value does not fit.  Fractions round half up into integers."""
    if isinstance(target, IntegralType):
        return F.round(c.try_cast("decimal(38,10)"), 0).try_cast(target)
    return c.try_cast(target)


def apply_schema(
    df: DataFrame,
    schema: StructType,
    max_lengths: Mapping[str, int] | None = None,
    allowed: Mapping[str, Sequence[str]] | None = None,
    violations: str = "schema_violations",
) -> DataFrame:
    """Conform rows to a declared schema and record what did not fit.

    Every declared column is cast (a missing column becomes NULL); a value
    that cannot be cast becomes NULL.  ``max_lengths`` declares character
    limits (a cast to a string type enforces none) and ``allowed`` the
    permitted labels of a column.  ``violations`` lists, per row, the rules
    broken: ``<column>:not_castable``, ``<column>:too_long`` and
    ``<column>:not_allowed``.
    """
    max_lengths = dict(max_lengths or {})
    allowed = {k: list(v) for k, v in (allowed or {}).items()}
    present = set(df.columns)
    out, problems = [], []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        conformed = _conform(src, f.dataType)
        out.append(conformed.alias(f.name))
        problems.append(F.when(src.isNotNull() & conformed.isNull(), F.lit(f"{f.name}:not_castable")))
        if f.name in max_lengths:
            problems.append(F.when(F.char_length(conformed) > max_lengths[f.name], F.lit(f"{f.name}:too_long")))
        if f.name in allowed:
            ok = conformed.isin(*allowed[f.name])
            problems.append(F.when(conformed.isNotNull() & ~ok, F.lit(f"{f.name}:not_allowed")))
    return df.select(*out, F.filter(F.array(*problems), lambda x: x.isNotNull()).alias(violations))
