"""A first draft of data-dictionary rules, from the values of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from qualitas.functions.checks import comparable_sql, is_populated, quote, type_ok

ENOUGH = 0.95
MOST_CHOICES = 50
TEXT_TYPES = ("boolean", "numeric", "date", "link")
RULE = (
    "table_name string, variable string, required boolean, data_type string, allowed_values array<string>, "
    "min_number double, max_number double, min_date date, max_date date"
)


def suggest_rules(name: str, df: DataFrame, enough: float = ENOUGH, most_choices: int = MOST_CHOICES) -> DataFrame:
    """One rule per column of ``df``: whether it is required, its type, and its allowed values or range.

    A column is required if the share ``enough`` of its rows is filled.  Text takes the first type
    that this share of its filled cells fits; text of at most ``most_choices`` different values is a
    dropdown.

    One pass counts what fits and finds the ranges.  Only columns that a sketch shows to have few
    different values are then looked at for these values, so free text is never gathered.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = [F.count(F.lit(1)).alias("rows")]
    for i, (column, dtype) in enumerate(types.items()):
        filled = is_populated(column, dtype)
        wanted.append(F.count_if(filled).alias(f"filled_{i}"))
        if isinstance(dtype, StringType):
            wanted += [F.count_if(filled & type_ok(column, dtype, t)).alias(f"{t}_{i}") for t in TEXT_TYPES]
            wanted.append(F.approx_count_distinct(F.when(filled, F.col(quote(column)))).alias(f"distinct_{i}"))
        for kind in ("numeric", "date"):
            value, _ = comparable_sql(quote(column), dtype, kind)
            if value and (isinstance(dtype, StringType) or kind == _stored_type(dtype)):
                wanted += [f(F.expr(value)).alias(f"{f.__name__}_{kind}_{i}") for f in (F.min, F.max)]
    found = df.agg(*wanted).first().asDict()

    rules, unsure = {}, []
    for i, (column, dtype) in enumerate(types.items()):
        filled = found[f"filled_{i}"]
        kind = _stored_type(dtype)
        if isinstance(dtype, StringType) and filled:
            kind = next((t for t in TEXT_TYPES if found[f"{t}_{i}"] >= enough * filled), "string")
            # The sketch is off by a few percent; twice the limit leaves no doubt.
            if kind == "string" and found[f"distinct_{i}"] <= 2 * most_choices:
                unsure.append(column)
        kind = kind if filled else None
        ends = [found.get(f"{end}_{t}_{i}") if t == kind else None for t in ("numeric", "date") for end in ("min", "max")]
        rules[column] = [name, column, found["rows"] > 0 and filled >= enough * found["rows"], kind, None, *ends]
    if unsure:
        values = [F.collect_set(F.when(is_populated(c, types[c]), F.col(quote(c)))).alias(str(i)) for i, c in enumerate(unsure)]
        for column, choices in zip(unsure, df.agg(*values).first()):
            if len(choices) <= most_choices:
                rules[column][3:5] = ["dropdown", sorted(choices)]
    return df.sparkSession.createDataFrame([tuple(r) for r in rules.values()], RULE)


def _stored_type(dtype) -> str | None:
    if isinstance(dtype, NumericType):
        return "numeric"
    return "date" if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)) else None
