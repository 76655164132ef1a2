"""Controllers' reviews on hand-worked rows and against reference SQL."""

import datetime as dt

import pytest

from desklake.plans import reviews

from tests.helpers import assert_same_rows, duck_rows

DAY = dt.date(2023, 3, 1)


def _run(hour):
    return dt.datetime(2023, 3, 2, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("query,sql", [(reviews.pnl_restatement_impact, reviews.PNL_RESTATEMENT_IMPACT_SQL),
                                       (reviews.pnl_reconciliation, reviews.PNL_RECONCILIATION_SQL),
                                       (reviews.refdata_gaps, reviews.REFDATA_GAPS_SQL)])
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_same_rows_as_sql(spark, data_dir, query, sql, size):
    rows = query(spark, f"{data_dir}/{size}").collect()
    assert rows
    assert_same_rows(rows, duck_rows(f"{data_dir}/{size}", sql))


PNL = "reval_date date, run_datetime timestamp, portfolio string, dtd_usd_and_adj double"


def test_restatements_compare_the_first_and_the_latest_run(spark):
    rows = [(DAY, _run(1), "A", 1.0), (DAY, _run(1), "a", 2.0), (DAY, _run(2), "A", 99.0), (DAY, _run(3), "A", 3.0),  # the same in the end
            (DAY, _run(1), "B", 5.0), (DAY, _run(3), "B", None), (DAY, _run(1), "C", None), (DAY, _run(3), "D ", 4.0),
            (DAY, None, "E", 1.0), (None, _run(3), "E", 1.0), (dt.date(2023, 3, 2), _run(1), "E", 1.0)]
    got = {r.portfolio: (r.first_dtd_usd, r.latest_dtd_usd, r.change, r.status) for r in reviews.restatement_impact_of(spark.createDataFrame(rows, PNL)).collect()}
    assert got == {"B": (5.0, 0.0, -5.0, "changed"), "C": (0.0, None, 0.0, "removed"), "D ": (None, 4.0, 4.0, "added")}


def test_reconciliation_keeps_one_sided_portfolios(spark):
    books = spark.createDataFrame([(DAY, _run(1), "A", 9.0), (DAY, _run(2), "A", 1.0), (DAY, _run(2), "B", 1.0), (DAY, _run(2), "C", 7.0)], PNL)
    deals = spark.createDataFrame([(DAY, _run(1), "a", 0.75), (DAY, _run(1), "B", 0.25), (DAY, _run(1), "B", 0.25), (DAY, _run(1), "D", None)], PNL)
    got = {r.portfolio: (r.difference, r.status) for r in reviews.reconciliation_of(books, deals).collect()}
    assert got == {"A": (0.25, "ok"), "B": (0.5, "break"), "C": (7.0, "no_deals"), "D": (0.0, "no_portfolio")}


def test_gaps_tell_dates_from_case_and_unknown_values(spark):
    used = spark.createDataFrame([("f", "c", "l", v, d) for v, d in [
        ("X", DAY), ("X", dt.date(2022, 1, 1)), ("X", dt.date(2022, 1, 1)), ("x", DAY), ("Y", DAY), (None, DAY), ("Z", None), ("O", DAY)]],
        "feed string, column_name string, lookup string, value string, date date")
    validity = spark.createDataFrame([("l", "X", dt.date(2023, 1, 1), DAY), ("l", "O", None, None), ("other", "Y", None, None)],
                                     "lookup string, key string, start_date date, end_date date")
    got = {r.value: (r.missing_rows, r.first_date, r.reason) for r in reviews.lookup_gaps(used, validity).collect()}
    assert got == {"X": (2, dt.date(2022, 1, 1), "dates"), "x": (1, DAY, "case"), "Y": (1, DAY, "unknown")}
