"""Cell checks as Spark Column expressions.

Each check returns a boolean Column that is true when the cell passes.  They are
built from built-in functions only, so they stay inside whole-stage codegen and
can be combined into one ``select`` per table, however many rules a table has.

A missing value (NULL, NaN or a blank string) fails only the populated check;
the type, dropdown and range checks let it pass, so one gap is charged once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Patterns that define the text spellings of each declared type.  ``\z`` anchors
# at the very end of the string, so a trailing line break fails.
NUMERIC_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LINK_PATTERN = r"^https?://[^\s/?#]+([/?#]\S*)?\z"
# Accepted boolean spellings, compared after lower-casing.
BOOLEAN_WORDS = ("true", "false", "yes", "no", "1", "0")
# A string made only of these characters counts as blank.
BLANK_PATTERN = r"^[ \t\r\n]*\z"

TYPE_NAMES = ("numeric", "date", "dropdown", "string", "link", "boolean")


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


# The checks are built as Spark SQL text and parsed once per check with
# ``F.expr``: one call into the JVM per check instead of one per function.


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _raw(pattern: str) -> str:
    return "r'" + pattern + "'"


def missing_sql(c: str, dtype: DataType) -> str:
    """SQL: NULL, NaN, or a string that is empty or holds only white space."""
    if _is_float(dtype):
        return f"({c} IS NULL OR isnan({c}))"
    if isinstance(dtype, StringType):
        return f"({c} IS NULL OR {c} RLIKE {_raw(BLANK_PATTERN)})"
    return f"({c} IS NULL)"


def numeric_sql(c: str) -> str:
    return f"({c} RLIKE {_raw(NUMERIC_PATTERN)})"


def date_sql(c: str) -> str:
    return f"({c} RLIKE {_raw(DATE_PATTERN)} AND try_to_date({c}, 'yyyy-MM-dd') IS NOT NULL)"


def link_sql(c: str) -> str:
    return f"({c} RLIKE {_raw(LINK_PATTERN)})"


def boolean_sql(c: str) -> str:
    words = ", ".join(sql_string(w) for w in BOOLEAN_WORDS)
    return f"(lower({c}) IN ({words}))"


def _stored_as(data_type: str, dtype: DataType) -> bool:
    if data_type == "numeric":
        return isinstance(dtype, NumericType)
    if data_type == "date":
        return isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
    if data_type == "boolean":
        return isinstance(dtype, BooleanType)
    return False


def _as_text(c: str, dtype: DataType) -> str:
    return c if isinstance(dtype, StringType) else f"CAST({c} AS STRING)"


def type_sql(c: str, dtype: DataType, data_type: str) -> str:
    """SQL of the validity check of a declared type (not dropdown)."""
    if data_type not in TYPE_NAMES or data_type == "dropdown":
        raise ValueError(f"not a type check: {data_type!r}")
    if data_type == "string" or _stored_as(data_type, dtype):
        return "TRUE"
    text = _as_text(c, dtype)
    test = {"numeric": numeric_sql, "date": date_sql, "link": link_sql, "boolean": boolean_sql}[data_type](text)
    return f"({missing_sql(c, dtype)} OR coalesce({test}, FALSE))"


def allowed_sql(c: str, dtype: DataType, allowed: Sequence[str] | None) -> str:
    """SQL of the dropdown check: exact, case-sensitive membership."""
    values = [v for v in (allowed or []) if v is not None]
    if not values:
        return missing_sql(c, dtype)
    member = f"{_as_text(c, dtype)} IN ({', '.join(sql_string(v) for v in values)})"
    return f"({missing_sql(c, dtype)} OR coalesce({member}, FALSE))"


def comparable_sql(c: str, dtype: DataType, data_type: str | None) -> tuple[str | None, str | None]:
    """SQL of the value a range check compares, and its kind ('number' or 'date').

    The value is NULL for unusable cells (missing, or text failing the type's
    check), which therefore pass.  ``(None, None)`` when the column cannot be
    range-checked at all.
    """
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return f"to_date({c})", "date"
    if isinstance(dtype, NumericType):
        if _is_float(dtype):
            return f"(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END)", "number"
        return f"CAST({c} AS DOUBLE)", "number"
    if isinstance(dtype, StringType):
        if data_type == "date":
            return f"(CASE WHEN {date_sql(c)} THEN try_to_date({c}, 'yyyy-MM-dd') END)", "date"
        if data_type in ("numeric", None, "string"):
            return f"(CASE WHEN {numeric_sql(c)} THEN CAST({c} AS DOUBLE) END)", "number"
    return None, None


def _bound_sql(text: str | None, kind: str) -> str | None:
    if text is None:
        return None
    if kind == "date":
        return f"to_date({sql_string(text)}, 'yyyy-MM-dd')"
    return f"CAST({float(text)!r} AS DOUBLE)"


def range_sql(c: str, dtype: DataType, data_type: str | None, min_value: str | None, max_value: str | None) -> str:
    """SQL of the accuracy check: min <= value <= max; missing and unusable pass."""
    if data_type is None and any(re.fullmatch(r"\d{4}-\d{2}-\d{2}", b) for b in (min_value, max_value) if b):
        data_type = "date"  # an untyped rule is of the kind of its bounds
    value, kind = comparable_sql(c, dtype, data_type)
    if value is None:
        return "TRUE"
    terms = []
    low, high = _bound_sql(min_value, kind), _bound_sql(max_value, kind)
    if low is not None:
        terms.append(f"{value} >= {low}")
    if high is not None:
        terms.append(f"{value} <= {high}")
    if not terms:
        return "TRUE"
    return f"({value} IS NULL OR coalesce({' AND '.join(terms)}, TRUE))"


# Column forms of the checks, for use with the DataFrame API.


def is_missing(name: str, dtype: DataType) -> Column:
    """NULL, NaN, or a string that is empty or holds only white space."""
    return F.expr(missing_sql(quote(name), dtype))


def is_populated(name: str, dtype: DataType) -> Column:
    """Populated check (completeness): the cell holds a value."""
    return F.expr(f"NOT {missing_sql(quote(name), dtype)}")


def type_ok(name: str, dtype: DataType, data_type: str) -> Column:
    """Validity check of a declared type (not dropdown); missing cells pass."""
    return F.expr(type_sql(quote(name), dtype, data_type))


def allowed_ok(name: str, dtype: DataType, allowed: Sequence[str] | None) -> Column:
    """Dropdown check: exact, case-sensitive membership; missing cells pass."""
    return F.expr(allowed_sql(quote(name), dtype, allowed))


def range_ok(name: str, dtype: DataType, data_type: str | None, min_value: str | None, max_value: str | None) -> Column:
    """Accuracy check: min <= value <= max, bounds inclusive, NULL bound open.

    Missing and unusable cells pass; validity charges those.
    """
    return F.expr(range_sql(quote(name), dtype, data_type, min_value, max_value))


def numeric_text(col: Column) -> Column:
    """The whole string is a plain decimal or scientific number."""
    return col.rlike(NUMERIC_PATTERN)


def date_text(col: Column) -> Column:
    """The whole string is yyyy-MM-dd and names a real calendar date."""
    return col.rlike(DATE_PATTERN) & F.try_to_date(col, "yyyy-MM-dd").isNotNull()


def blank_flag(flag: Column) -> Column:
    """A flag cell is blank when it is NULL or NaN."""
    return flag.isNull() | F.isnan(flag)


def clean_flag(flag: Column) -> Column:
    """Flag as a double with NaN turned into NULL, so sums skip it like pandas."""
    value = flag.cast("double")
    return F.when(~F.isnan(value), value)


def percent(passed: Column, total: Column) -> Column:
    """passed / total * 100 as a double, NULL when total is 0 or NULL."""
    return F.try_divide(passed.cast("double"), total.cast("double")) * F.lit(100.0)
