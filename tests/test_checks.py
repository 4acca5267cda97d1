"""Cell checks on hand-written values, including odd spellings."""

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from qualitas.functions import checks as C

# Made-up cell values covering each rule's passing and failing spellings.
CASES = [
    # value, populated, numeric, date, link, boolean
    ("a", True, False, False, False, False),
    ("12", True, True, False, False, False),
    ("-1.5", True, True, False, False, False),
    ("1e3", True, True, False, False, False),
    (".5", True, True, False, False, False),
    ("1,000", True, False, False, False, False),
    ("1d", True, False, False, False, False),
    ("1_000", True, False, False, False, False),
    ("NaN", True, False, False, False, False),
    ("Infinity", True, False, False, False, False),
    ("12\n", True, False, False, False, False),
    ("12.5 ", True, False, False, False, False),
    ("2024-02-29", True, False, True, False, False),
    ("2023-02-29", True, False, False, False, False),
    ("2020-13-01", True, False, False, False, False),
    ("2024", True, True, False, False, False),
    ("2024-1-5", True, False, False, False, False),
    ("2024/01/05", True, False, False, False, False),
    ("2024-01-05 x", True, False, False, False, False),
    ("http://example.org", True, False, False, True, False),
    ("https://example.org/a?b=1", True, False, False, True, False),
    ("example.org", True, False, False, False, False),
    ("https://", True, False, False, False, False),
    ("https://a b", True, False, False, False, False),
    ("TRUE", True, False, False, False, True),
    ("no", True, False, False, False, True),
    ("1", True, True, False, False, True),
    ("2", True, True, False, False, False),
    ("Y", True, False, False, False, False),
    ("", False, True, True, True, True),
    ("  ", False, True, True, True, True),
    ("\t\n", False, True, True, True, True),
    (None, False, True, True, True, True),
]


@pytest.fixture(scope="module")
def values(spark):
    schema = StructType([StructField("v", StringType())])
    return spark.createDataFrame([(c[0],) for c in CASES], schema)


def test_type_checks(values):
    dtype = StringType()
    out = values.select(
        "v",
        C.is_populated("v", dtype).alias("pop"),
        C.type_ok("v", dtype, "numeric").alias("num"),
        C.type_ok("v", dtype, "date").alias("date"),
        C.type_ok("v", dtype, "link").alias("link"),
        C.type_ok("v", dtype, "boolean").alias("bool"),
        C.type_ok("v", dtype, "string").alias("str"),
    ).collect()
    got = {r["v"]: (r["pop"], r["num"], r["date"], r["link"], r["bool"]) for r in out}
    for case in CASES:
        assert got[case[0]] == case[1:], case[0]
    assert all(r["str"] for r in out)


def test_dropdown_and_range(values):
    dtype = StringType()
    out = values.select(
        "v",
        C.allowed_ok("v", dtype, ["A", "1", "TRUE"]).alias("dd"),
        C.range_ok("v", dtype, "numeric", "0", "120").alias("rng"),
        C.range_ok("v", dtype, "date", "2024-01-01", None).alias("from2024"),
    ).collect()
    got = {r["v"]: (r["dd"], r["rng"], r["from2024"]) for r in out}
    assert got["1"][0] and got["TRUE"][0] and not got["no"][0]
    assert got[""][0] and got[None][0]
    assert got["12"][1] and not got["1e3"][1] and not got["-1.5"][1] and not got["2024"][1]
    assert got["abc" if "abc" in got else "a"][1]
    assert got["2024-02-29"][2] and got["2023-02-29"][2] and got[None][2]


def test_range_bounds_inclusive(spark):
    df = spark.createDataFrame([("0",), ("120",), ("-1",), ("120.5",), ("0200",)], "v string")
    out = dict(df.select("v", C.range_ok("v", StringType(), "numeric", "0", "120").alias("ok")).collect())
    assert out == {"0": True, "120": True, "-1": False, "120.5": False, "0200": False}
