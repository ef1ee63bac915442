import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickweave.functions.text import parse_any_date, parse_date
from tickweave.operators import shape
from tickweave.plans import requests as rq
from tickweave.sources import read_table


def _long(spark):
    rows = [("A", dt.date(2025, 1, 2), "PX_LAST", "10.5"), ("A", dt.date(2025, 1, 3), "PX_LAST", None),
            ("A", dt.date(2025, 1, 2), "PX_VOLUME", "1,200"), ("B", dt.date(2025, 1, 2), "PX_LAST", "7")]
    return spark.createDataFrame(rows, "ticker string, date date, field string, value string")


def test_reshape_formats(spark):
    long = _long(spark)
    assert shape.reshape(long, "long", ["PX_LAST"]).count() == 4
    types = F.when(F.col("field") == "PX_VOLUME", "int64").otherwise("float64")
    typed = {(r.ticker, r.date, r.field): r for r in shape.reshape(long, "long_typed", [], types).collect()}
    assert typed[("A", dt.date(2025, 1, 2), "PX_VOLUME")].value_i64 == 1200
    assert typed[("A", dt.date(2025, 1, 2), "PX_LAST")].value_f64 == 10.5
    meta = shape.reshape(long, "metadata", [], types).collect()
    assert {r.dtype for r in meta} == {"int64", "float64"}
    wide = {r.ticker: r for r in shape.reshape(long, "wide", ["PX_LAST", "PX_VOLUME"], order_cols=["date"]).collect()}
    # The last row wins even when its value is null.
    assert wide["A"].PX_LAST is None and wide["A"].PX_VOLUME == "1,200" and wide["B"].PX_VOLUME is None
    with pytest.raises(shape.ShapeError):
        shape.reshape(long, "columnar", [])


def test_concat_and_normalized(spark):
    a = spark.createDataFrame([("A", 1.0)], "ticker string, value double")
    b = spark.createDataFrame([("B", 2.0)], "ticker string, value double")
    assert shape.concat([a, b]).count() == 2
    c = spark.createDataFrame([("C", None)], "ticker string, value string")
    with pytest.raises(shape.ShapeError):
        shape.concat([a, c])
    out = shape.concat_normalized([a, c], all_null={1: {"value"}})
    assert dict(out.dtypes)["value"] == "double" and out.count() == 2
    d = spark.createDataFrame([("D", "x")], "ticker string, value string")
    with pytest.raises(shape.ShapeError):
        shape.concat_normalized([a, d])
    e = spark.createDataFrame([("E", 5)], "ticker string, extra int")
    assert shape.concat_normalized([a, e]).filter(F.col("ticker") == "A").first().extra is None


def test_bulk_rows(spark, odd):
    cds = read_table(spark, odd, "cds_series")
    got = shape.bulk_rows(cds, "tenors")
    want = cds.filter(F.col("tenors").isNotNull()).select(F.sum(F.size("tenors"))).first()[0]
    assert got.count() == want and set(got.columns) == {"ticker", "field", "value"}
    s = spark.createDataFrame([("X", [(1, "a"), (2, "b")]), ("Y", [])], "ticker string, rows array<struct<n:int,s:string>>")
    assert [tuple(r) for r in shape.bulk_rows(s, "rows").orderBy("n").collect()] == [("X", "rows", 1, "a"), ("X", "rows", 2, "b")]


def test_field_info_in_request_order(spark, sf001):
    cat = rq.field_catalog(read_table(spark, sf001, "field_history"))
    got = [r.field_id for r in rq.field_info(cat, ["px_volume", "NOPE", " PX_LAST "]).collect()]
    assert got == ["PX_VOLUME", "PX_LAST"]


def test_broadcast_only_under_both_bounds(spark):
    from tickweave.operators.joins import broadcast_if_small, measure
    df = spark.createDataFrame([("abcd", 1, [1, 2]), (None, 2, None)], "s string, n long, a array<int>")
    rows, size = measure(df)
    assert rows == 2 and size == 4 + 8 + 8 + len('{"a":[1,2]}') + len("{}")

    def broadcast_marked(d):
        return "ResolvedHint" in d._jdf.queryExecution().analyzed().toString() or \
            "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert broadcast_marked(broadcast_if_small(df))
    assert not broadcast_marked(broadcast_if_small(df, max_rows=1))
    assert not broadcast_marked(broadcast_if_small(df, max_bytes=10))


def test_lists_explode_one_after_another(spark):
    df = spark.createDataFrame([(1, ["a", "b"], [1, 2]), (2, [], [3]), (3, None, None)], "id int, x array<string>, y array<int>")
    got = sorted(map(tuple, shape.explode_columns(df, ["x", "y"]).collect()), key=str)
    assert got == [(1, "a", 1), (1, "a", 2), (1, "b", 1), (1, "b", 2), (2, None, 3), (3, None, None)]


def test_stable_union_keeps_the_order_of_the_first(spark):
    of = lambda rows: spark.createDataFrame(rows, "ticker string, place int")
    got = shape.stable_union(of([("C", 1), ("A", 2), ("C", 3)]), of([("A", 0), ("B", 0), ("B", 5)]), ["ticker"], ["place"])
    assert [(r.position, r.ticker, r.in_first) for r in got.orderBy("position").collect()] == [(0, "C", True), (1, "A", True), (2, "B", False)]


def test_date_span_falls_back(spark):
    df = spark.createDataFrame([(None,)], "d date")
    assert tuple(df.agg(*shape.date_span("d", "2024-01-01")).first()) == (dt.date(2024, 1, 1), None)


def test_strict_and_lenient_dates(spark):
    read = lambda parse, text: spark.range(1).select(parse(F.lit(text))).first()[0]
    third = dt.date(2025, 2, 3)
    for text in ("20250203", " 2025-02-03 ", "2025/02/03", "03-02-2025", "03/02/2025"):
        assert read(parse_date, text) == third
    assert read(parse_date, None) is None
    for text in ("2025-2-3", "02/30/2025", "", "2025-02-03T00:00:00"):
        with pytest.raises(Exception, match="not a date"):
            read(parse_date, text)
    assert read(parse_any_date, "2025-02-03T10:00:00") == third and read(parse_any_date, "02/03/2025") == third
    assert read(parse_any_date, "soon") is None
