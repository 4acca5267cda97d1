"""Data-dictionary rules applied to raw tables.

A rule table has one row per column of a raw table::

    table_name, variable   which column the rule is for
    is_identifier          the table's marked columns form its record identifier
    required               checked for completeness (populated check)
    data_type              numeric, date, dropdown, string, link or boolean;
                           NULL means no validity check
    allowed_values         the dropdown's values (exact, case-sensitive)
    min_value, max_value   inclusive accuracy bounds as text; NULL is open

The rule table is schema-sized (it does not grow with the data), so it is
collected once and turned into Column expressions.  Each raw table is then
checked in a single ``select``/``agg``, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions import checks as C

# Upper bound on the rules collected to the driver; a dictionary beyond this is
# not a dictionary but data, and should be joined instead.

@dataclass(frozen=True)
class Rule:
    table_name: str
    variable: str
    is_identifier: bool
    required: bool
    data_type: str | None
    allowed_values: tuple[str, ...] | None
    min_value: str | None
    max_value: str | None


@dataclass(frozen=True)
class Check:
    """One test of one column: its dimension, kind, rule and pass condition.

    ``sql`` is the condition as Spark SQL text; ``passes`` is its Column.
    """

    dimension: str
    kind: str
    rule: Rule
    sql: str

    @property
    def passes(self) -> Column:
        return F.expr(self.sql)


def load_rules(dictionary: DataFrame) -> list[Rule]:
    """Collect the rule table, one rule per (table_name, variable), in table order."""
    rows = dictionary.collect()
    seen: dict[tuple[str, str], Rule] = {}
    for r in rows:
        key = (r["table_name"], r["variable"])
        if key in seen:
            continue
        allowed = r["allowed_values"]
        seen[key] = Rule(
            table_name=r["table_name"],
            variable=r["variable"],
            is_identifier=bool(r["is_identifier"]),
            required=bool(r["required"]),
            data_type=r["data_type"],
            allowed_values=None if allowed is None else tuple(allowed),
            min_value=r["min_value"],
            max_value=r["max_value"],
        )
    return list(seen.values())


def rules_for(rules: Iterable[Rule], table: str, df: DataFrame | None = None) -> list[Rule]:
    """Rules of one table (those whose column exists, when ``df`` is given)."""
    out = [r for r in rules if r.table_name == table]
    if df is not None:
        cols = set(df.columns)
        out = [r for r in out if r.variable in cols]
    return out


def validate_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> None:
    """Fail when a rule names a table or a column that does not exist."""
    for r in rules:
        if r.table_name not in tables:
            raise ValueError(f"rule for unknown table {r.table_name!r}")
        if r.variable not in tables[r.table_name].columns:
            raise ValueError(f"rule for unknown column {r.table_name}.{r.variable}")


def identifier(rules: Sequence[Rule], table: str, df: DataFrame) -> list[str]:
    """The table's identifier columns, in table order."""
    marked = {r.variable for r in rules_for(rules, table, df) if r.is_identifier}
    return [c for c in df.columns if c in marked]


def table_checks(df: DataFrame, rules: Sequence[Rule], kinds: Iterable[str] | None = None) -> list[Check]:
    """Checks of one table's rules, as Column expressions over its rows.

    ``kinds`` limits the result to some of populated, type, dropdown and range.
    """
    chosen = None if kinds is None else set(kinds)

    def wanted(kind: str) -> bool:
        return chosen is None or kind in chosen

    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Check] = []
    for r in rules:
        if r.variable not in types:
            continue
        col, dtype = C.quote(r.variable), types[r.variable]
        if r.required and wanted("populated"):
            out.append(Check("Completeness", "populated", r, f"NOT {C.missing_sql(col, dtype)}"))
        if r.data_type == "dropdown" and wanted("dropdown"):
            out.append(Check("Validity", "dropdown", r, C.allowed_sql(col, dtype, r.allowed_values)))
        elif r.data_type in C.TYPE_NAMES and r.data_type != "dropdown" and wanted("type"):
            out.append(Check("Validity", "type", r, C.type_sql(col, dtype, r.data_type)))
        if (r.min_value is not None or r.max_value is not None) and wanted("range"):
            ok = C.range_sql(col, dtype, r.data_type, r.min_value, r.max_value)
            out.append(Check("Accuracy", "range", r, ok))
    return out


def check_counts(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    kinds: Iterable[str] | None = None,
) -> DataFrame:
    """Passing cells per check: one global aggregate per table, then a union.

    Columns: dimension, kind, table_name, variable, data_type, rows, passed,
    failed.  Each table's aggregate is a single partial-then-final row, so no
    shuffle carries data rows.
    """
    parts = []
    for name, df in tables.items():
        chosen = table_checks(df, rules_for(rules, name, df), kinds)
        if not chosen:
            continue
        agg = df.agg(
            F.expr("count(1) AS rows"),
            *[F.expr(f"count_if({c.sql}) AS p{i}") for i, c in enumerate(chosen)],
        )
        entries = ", ".join(
            f"{C.sql_string(c.dimension)}, {C.sql_string(c.kind)}, {C.sql_string(c.rule.variable)}, "
            f"{'CAST(NULL AS STRING)' if c.rule.data_type is None else C.sql_string(c.rule.data_type)}, p{i}"
            for i, c in enumerate(chosen)
        )
        parts.append(
            agg.selectExpr(
                f"{C.sql_string(name)} AS table_name",
                "rows",
                f"stack({len(chosen)}, {entries}) AS (dimension, kind, variable, data_type, passed)",
            ).selectExpr(
                "dimension", "kind", "table_name", "variable", "data_type",
                "CAST(rows AS BIGINT) AS rows",
                "CAST(passed AS BIGINT) AS passed",
                "CAST(rows - passed AS BIGINT) AS failed",
            )
        )
    if not parts:
        raise ValueError("no rule applies to any of the tables")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_rollup(df: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Per non-NULL key, lower (all rows pass) and upper (any row passes) sums.

    Returns one row per key with ``lower`` and ``upper`` summed over the
    checks; min and max are partial aggregates, so a key holding many rows is
    combined map-side before the shuffle.
    """
    flags = df.where(F.col(key).isNotNull()).select(
        key, *[c.passes.cast("int").alias(f"v{i}") for i, c in enumerate(checks)]
    )
    per_key = flags.groupBy(key).agg(
        *[F.min(f"v{i}").alias(f"lo{i}") for i in range(len(checks))],
        *[F.max(f"v{i}").alias(f"hi{i}") for i in range(len(checks))],
    )
    lower = sum((F.col(f"lo{i}") for i in range(len(checks))), F.lit(0))
    upper = sum((F.col(f"hi{i}") for i in range(len(checks))), F.lit(0))
    return per_key.select(key, lower.alias("lower"), upper.alias("upper"))


# ------------------------------------------------------------ flag makers
#
# Each returns a wide flag table: the key column plus one 0/1 column per
# checked column, one row per source row, in a single projection.


def _flag_table(df: DataFrame, key: str, conditions: Mapping[str, str]) -> DataFrame:
    if key not in df.columns:
        raise ValueError(f"table has no key column {key!r}")
    if key in conditions:
        raise ValueError(f"the key column {key!r} cannot also be a flag column")
    return df.select(
        F.col(C.quote(key)),
        *[F.expr(f"CAST({sql} AS INT)").alias(name) for name, sql in conditions.items()],
    )


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def flag_populated(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """1 where a required column is filled (not NULL, NaN or blank text)."""
    types = _types(df)
    return _flag_table(df, key, {c: f"NOT {C.missing_sql(C.quote(c), types[c])}" for c in required})


def flag_type(df: DataFrame, key: str, types_by_column: Mapping[str, str]) -> DataFrame:
    """1 where a value has its declared type (numeric, date, link, boolean, string)."""
    types = _types(df)
    return _flag_table(
        df, key, {c: C.type_sql(C.quote(c), types[c], t) for c, t in types_by_column.items()}
    )


def flag_allowed_values(df: DataFrame, key: str, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """1 where a dropdown value is one of its allowed values (exact match)."""
    types = _types(df)
    return _flag_table(df, key, {c: C.allowed_sql(C.quote(c), types[c], v) for c, v in allowed.items()})


def flag_range(
    df: DataFrame,
    key: str,
    ranges: Mapping[str, tuple[str | None, str | None]],
    data_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """1 where a value lies within its inclusive (min, max); NULL bounds are open."""
    types = _types(df)
    data_types = data_types or {}
    return _flag_table(
        df,
        key,
        {c: C.range_sql(C.quote(c), types[c], data_types.get(c), lo, hi) for c, (lo, hi) in ranges.items()},
    )


def apply_dictionary(
    tables: Mapping[str, DataFrame], key: str, rules: Sequence[Rule]
) -> dict[str, dict[str, DataFrame]]:
    """Wide flag tables of every dimension: ``{dimension: {table: flags}}``.

    Completeness holds populated checks of required columns, Validity type or
    dropdown checks, Accuracy range checks.  Tables without a rule for a
    dimension are left out of it.  The key indexes the wide tables, so rules on
    the key column itself are not among their variables.
    """
    kinds = {"Completeness": ["populated"], "Validity": ["type", "dropdown"], "Accuracy": ["range"]}
    out: dict[str, dict[str, DataFrame]] = {dim: {} for dim in kinds}
    for name, df in tables.items():
        for dim, wanted in kinds.items():
            checks = [c for c in table_checks(df, rules_for(rules, name, df), wanted) if c.rule.variable != key]
            if checks:
                out[dim][name] = _flag_table(df, key, {c.rule.variable: c.sql for c in checks})
    return {dim: flags for dim, flags in out.items() if flags}
