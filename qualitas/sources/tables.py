"""Declared schemas of the registry tables and a schema-enforcing reader.

Reading with a declared schema means a delivery with a renamed or retyped
column fails at once instead of producing silently wrong scores, and Spark
skips schema inference over many files.  Column pruning and filter pushdown
still apply: only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "patients": _schema(
        ("pnum", L), ("site_code", S), ("given_name", S), ("family_name", S), ("sex", S),
        ("birth_date", S), ("death_date", S), ("postcode", S), ("email", S),
        ("consent_status", S), ("enrolled_at", T), ("updated_at", T), ("notes", S),
    ),
    "diagnoses": _schema(
        ("pnum", L), ("diagnosis_no", I), ("diagnosis_date", S), ("icd10_code", S),
        ("primary_site", S), ("stage", S), ("histology", S), ("grade", S),
        ("age_at_diagnosis", S), ("report_url", S),
    ),
    "treatments": _schema(
        ("pnum", L), ("line_no", I), ("regimen", S), ("drug_codes", ArrayType(S, True)),
        ("start_date", S), ("end_date", S), ("cycles", S), ("dose_mg", D),
        ("response", S), ("on_trial", S),
    ),
    "lab_results": _schema(
        ("result_id", L), ("pnum", L), ("test_code", S), ("value_text", S), ("unit", S),
        ("ref_low", D), ("ref_high", D), ("collected_at", T), ("received_at", T),
        ("lab_site", S), ("result_status", S), ("comment", S),
    ),
    "dup_flags": _schema(
        ("snapshot_date", DateType()), ("table_name", S), ("pnum", L), ("record_no", L),
        ("is_duplicate", B),
    ),
    "cell_flags": _schema(
        ("snapshot_date", DateType()), ("dimension", S), ("table_name", S), ("pnum", L),
        ("record_no", L), ("variable", S), ("flag", D),
    ),
    "data_dictionary": _schema(
        ("table_name", S), ("variable", S), ("is_identifier", B), ("required", B),
        ("data_type", S), ("allowed_values", ArrayType(S, True)), ("min_value", S),
        ("max_value", S),
    ),
    "snapshot_sources": _schema(
        ("snapshot_date", DateType()), ("data", S), ("parameters", S), ("data_dictionary", S),
    ),
    "snapshot_tables": _schema(
        ("snapshot_date", DateType()), ("dimension", S), ("table_name", S), ("variables", ArrayType(S, True)),
    ),
}

RAW_TABLES = ("patients", "diagnoses", "treatments", "lab_results")
FLAG_TABLES = ("dup_flags", "cell_flags", "snapshot_sources")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _compatible(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    numeric = (NumericType, BooleanType)
    return isinstance(actual, numeric) and isinstance(declared, numeric)


def read_table_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and hold it to its declared schema, failing on a mismatch.

    A declared read schema alone would fill a missing column with NULLs; this
    compares the files' own schema first.  Numeric and boolean columns may
    arrive in another numeric type and are cast; anything else must match.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(table_path(root, name))
    actual = {f.name: f.dataType for f in found.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{name} lacks column {field.name!r}")
        elif not _compatible(actual[field.name], field.dataType):
            problems.append(
                f"{name}.{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("; ".join(problems))
    return found.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw extracts, keyed by table name, in dictionary order."""
    return {name: read_table(spark, root, name) for name in RAW_TABLES}


def require_flag_schema(df: DataFrame, key: str, flag_columns: list[str]) -> None:
    """Fail early when a flag table lacks its key or has a non-numeric flag."""
    names = set(df.columns)
    if key not in names:
        raise ValueError(f"flag table has no key column {key!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    for col in flag_columns:
        if col not in types:
            raise ValueError(f"flag table has no column {col!r}")
        if not isinstance(types[col], (NumericType, BooleanType)):
            raise ValueError(f"flag column {col!r} is {types[col].simpleString()}, not numeric or boolean")
