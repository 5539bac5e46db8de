"""Parse delivered CSV files stored one line per row.

Crop returns arrive as CSV files; each line is stored as a row
``(file_name, line_no, line, received_at)``.  Parsing works on those rows
with Spark SQL string functions only (no Python per line), so it scales
with the number of lines and keeps whole-stage code generation:

* a leading byte-order mark and one trailing carriage return are removed;
* a line is well formed when it matches the CSV grammar -- fields separated
  by commas, each either unquoted (no comma or quote) or wrapped in double
  quotes with inner quotes doubled;
* fields are extracted by one regular expression and unquoted;
* each field is checked against its declared type and length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
# One CSV field: a quoted field with doubled inner quotes, or an unquoted run without comma or quote.
# Written as runs of plain characters with possessive quantifiers, so the matcher loops instead of
# recursing once per character (a long quoted field would otherwise overflow the task's stack).
# Giving up a doubled quote never helps: a closing quote must be followed by a comma or the end.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE_PATTERN = f"\\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*\\z"
# Applied to ',' + line: every match starts at a separator, so no match is empty.
SPLIT_PATTERN = f",({FIELD_PATTERN})"
MISSING = "NA"


@dataclass(frozen=True)
class Field:
    """A declared column: name and kind (``text``, ``int``, ``bigint`` or ``decimal``)."""

    name: str
    kind: str
    max_chars: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == "text":
            return "string"
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        return self.kind


def strip_line(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "\\A\\x{FEFF}", ""), "\\r\\z", "")


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a well-formed line, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(SPLIT_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble its inner quotes."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.greatest(F.length(field) - 2, F.lit(0))), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def number_pattern(f: Field) -> str:
    if f.kind in ("int", "bigint"):
        return "\\A[+-]?[0-9]+\\z"
    return f"\\A[+-]?(?:[0-9]+(?:\\.[0-9]{{0,{f.scale}}})?|\\.[0-9]{{1,{f.scale}}})\\z"


def is_missing(value: Column) -> Column:
    return (value == "") | (value == MISSING)


def _stage(df: DataFrame) -> DataFrame:
    """Keep the optimizer from folding the next projection into this one.

    Without it, every reference to an extracted field would repeat the whole
    split-and-unquote expression, and the generated code would outgrow the
    JVM method limit.  A one-element ``inline`` is a cheap barrier.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_lines(lines: DataFrame, fields: Sequence[Field], line_col: str = "line") -> DataFrame:
    """Classify stripped lines and type their fields.

    Adds ``reason`` (NULL when the line is accepted; otherwise the first rule
    broken: ``field_count``, ``too_long`` or ``bad_number``) and one typed
    column per declared field.  Empty and ``NA`` fields become NULL.

    The work is staged (split, unquote, check) so each regular expression
    runs once per line and the generated code stays small.
    """
    line = F.col(line_col)
    split = _stage(
        lines.withColumn("_raw", split_fields(line)).withColumn(
            "_shaped", line.rlike(LINE_PATTERN) & (F.size(F.col("_raw")) == len(fields))
        )
    )
    values = _stage(
        split.withColumns({f"_v_{f.name}": unquote(F.try_element_at("_raw", F.lit(i + 1))) for i, f in enumerate(fields)})
    )
    checks = {}
    for f in fields:
        v = F.col(f"_v_{f.name}")
        if f.kind == "text":
            fits = F.lit(True) if f.max_chars is None else F.coalesce(F.char_length(v) <= f.max_chars, F.lit(True))
            checks[f"_len_{f.name}"] = fits
            checks[f.name] = F.when(~is_missing(v), v)
        else:
            parsed = v.try_cast(f.spark_type)
            checks[f"_num_{f.name}"] = F.coalesce(is_missing(v) | (v.rlike(number_pattern(f)) & parsed.isNotNull()), F.lit(False))
            checks[f.name] = F.when(~is_missing(v), parsed)
    checked = _stage(values.withColumns(checks))
    too_long = F.lit(False)
    bad_number = F.lit(False)
    for f in fields:
        if f.kind == "text":
            too_long = too_long | ~F.col(f"_len_{f.name}")
        else:
            bad_number = bad_number | ~F.col(f"_num_{f.name}")
    reason = (
        F.when(~F.col("_shaped"), F.lit("field_count"))
        .when(too_long, F.lit("too_long"))
        .when(bad_number, F.lit("bad_number"))
    )
    helper = ["_raw", "_shaped", *[c for c in checks if c.startswith("_")], *[f"_v_{f.name}" for f in fields]]
    return checked.withColumn("reason", reason).drop(*helper)
