"""Schema contracts: parsing with patterns, renames, constants, copies, rounding, versions."""

import datetime as dt

import pytest

from desklake.operators.contracts import (NULL, Contract, Field, apply_contract, cast_by_contract,
                                          select_by_contract, select_by_version)


def test_cast_by_contract_bad_values_become_null(spark):
    c = Contract((Field("d", "date"), Field("t", "timestamp"), Field("n", "double", strip_commas=True), Field("i", "int")))
    df = spark.createDataFrame([("2023-01-05", "2023-01-05 10:00:00", "1,234.5", "12"),
                                ("05/01/2023", "", "N/A", "x"), (None, None, None, None)], "d string, t string, n string, i string")
    rows = cast_by_contract(df, c).collect()
    assert rows[0].d == dt.date(2023, 1, 5) and rows[0].n == 1234.5 and rows[0].i == 12
    assert rows[0].t.replace(tzinfo=None) == dt.datetime(2023, 1, 5, 10, 0)
    assert rows[1] == rows[2] == (None, None, None, None)


def test_apply_contract_in_one_projection(spark):
    c = Contract((Field("valuation_date", "date", source="Reval_Date"), Field("source", default="LNG"),
                  Field("note", default=NULL), Field("amount", "double", source="Amt", rounding=True),
                  Field("amount_copy", "double", copy="amount")))
    df = spark.createDataFrame([("2020-01-02", "2.5", "extra")], "Reval_Date string, Amt string, other string")
    out = apply_contract(df, c, parse=True)
    assert out.columns == ["valuation_date", "source", "note", "amount", "amount_copy"]
    r = out.collect()[0]
    assert (r.valuation_date, r.source, r.note, r.amount, r.amount_copy) == (dt.date(2020, 1, 2), "LNG", None, 3, 3)


def test_select_by_contract_and_version(spark):
    c = Contract((Field("a"), Field("b", since=2)))
    df = spark.createDataFrame([("x", "y", "z")], "b string, a string, c string")
    assert select_by_contract(df, c).columns == ["a", "b"]
    assert select_by_version(df, c, 1).columns == ["a"]
    with pytest.raises(ValueError):
        select_by_contract(df.drop("b"), c)


def test_header_cleaning_and_compact_months(spark):
    from desklake.functions.text import clean_headers, month_from_yyyymm
    df = spark.createDataFrame([(1.0, 202403), (2.0, 202413)], "`Hedge_Qty_-_Current` double, m int")
    out = clean_headers(df)
    assert out.columns == ["Hedge_Qty_Current", "m"]
    assert [r[0] for r in out.select(month_from_yyyymm("m")).collect()] == [dt.date(2024, 3, 1), None]
