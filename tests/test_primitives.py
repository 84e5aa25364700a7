"""Single steps on made-up rows, with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from spendlens.functions.rows import fingerprint
from spendlens.operators import filters, prepare
from spendlens.operators.order import number_rows_counted


def test_numbering_spans_many_partitions(spark):
    rows = [(i % 7 if i % 11 else None, float(i % 13), f"k{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b double, c string").repartition(37)
    keys = [("a", "asc"), ("b", "desc"), ("c", "asc")]
    numbered, total = number_rows_counted(df, keys, "n")
    got = [(r["a"], r["b"], r["c"], r["n"]) for r in numbered.orderBy("n").collect()]
    assert total == 5000
    assert [g[3] for g in got] == list(range(1, 5001))

    def key(r):
        return (r[0] is None, r[0] if r[0] is not None else 0, -r[1], r[2])

    assert [g[:3] for g in got] == sorted(rows, key=key)


def test_fingerprint_separates_swapped_and_null_values(spark):
    df = spark.createDataFrame(
        [("x", None, "1"), (None, "x", "1"), ("x", "", "1"), ("x", None, "1"), ("1", "x", None)],
        "p string, q string, r string",
    )
    prints = [tuple(r) for r in df.select(*fingerprint(["p", "q", "r"])).collect()]
    assert prints[0] == prints[3]
    assert len({prints[0], prints[1], prints[2], prints[4]}) == 4


def test_fingerprint_ignores_column_order(spark):
    df = spark.createDataFrame([("a", "b")], "p string, q string")
    one = df.select(*fingerprint(["p", "q"])).collect()[0]
    two = df.select(F.col("q"), F.col("p")).select(*fingerprint(["q", "p"])).collect()[0]
    assert tuple(one) == tuple(two)


def _values(spark, values, step, kind="string"):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r["v"] for r in step(table).orderBy("i").collect()]


def test_missing_amounts_are_filled_or_dropped(spark):
    amounts = [1.5, None, -2.0, float("inf"), 0.0]
    assert _values(spark, amounts, lambda t: prepare.fill_missing_amount(t, "v"), "double") == [1.5, 0.0, -2.0, float("inf"), 0.0]
    assert _values(spark, amounts, lambda t: prepare.drop_missing_amount(t, "v"), "double") == [1.5, -2.0, float("inf"), 0.0]


def test_missing_set_asides_get_their_label_and_codes_lose_a_fraction(spark):
    set_asides = _values(spark, [None, "", "8(A) SOLE SOURCE"], lambda t: prepare.fill_set_aside(t, "v"))
    assert set_asides == ["NO SET ASIDE USED.", "", "8(A) SOLE SOURCE"]
    codes = _values(spark, ["541611.0", "0401", "R499", "10.05", None], lambda t: prepare.code_as_text(t, "v"))
    assert codes == ["541611", "0401", "R499", "10.05", None]


def test_filters_compare_exact_values(spark):
    assert _values(spark, ["R408", "r408", "R408 ", None, "D302"], lambda t: filters.filter_codes(t, ["R408"], "v")) == ["R408"]
    names = ["Department of Justice", "Department of Justice ", "DEPARTMENT OF JUSTICE", None]
    assert _values(spark, names, lambda t: filters.filter_agencies(t, names[:1], "v")) == names[:1]
    assert _values(spark, names, lambda t: filters.filter_known_agency(t, "v")) == names[:3]
    assert _values(spark, [2023, 2024, None, 2024], lambda t: filters.filter_fiscal_year(t, 2024, "v"), "int") == [2024, 2024]
    assert _values(spark, ["YES", "NO", "None", None, "none"], lambda t: filters.filter_sap_reported(t, "v")) == ["YES", "NO", "none"]
