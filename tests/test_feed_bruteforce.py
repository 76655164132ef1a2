"""Feed-file queries against a brute-force reading of the same files in plain Python."""

import csv
import io

import pyarrow.parquet as pq

from desklake.plans import feeds
from desklake.schemas import DEAL_CHANGES


def _files(data_dir):
    t = pq.read_table(f"{data_dir}/sf0.01/feed_files.parquet").to_pylist()
    out = {}
    for row in t:
        content = row["content"] or b""
        if not content or b"\x00" in content.split(b"\n", 1)[0]:
            out[row["path"]] = None
            continue
        text = content.decode("cp1252", errors="replace")
        out[row["path"]] = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return out


def test_ingest_lineage_and_logs_match_brute_force(spark, data_dir):
    files = _files(data_dir)
    base = f"{data_dir}/sf0.01"

    lineage = {(r.path, r.record_number): r.row_type for r in feeds.feed_csv_lineage(spark, base).collect()}
    expected = {}
    for path, recs in files.items():
        if recs is None:
            expected[(path, None)] = "error"
            continue
        for i, cells in enumerate(recs, start=1):
            expected[(path, i)] = "header" if i == 1 else ("error" if len(cells) < len(recs[0]) else "data")
    assert lineage == expected

    headers = {r.path: r.header for r in feeds.feed_csv_header_log(spark, base).collect()}
    assert headers == {p: (recs[0] if recs else None) for p, recs in files.items()}

    errors = sorted((r.path, r.record_number or 0) for r in feeds.feed_csv_error_log(spark, base).collect())
    want_errors = sorted([(p, 0) for p, recs in files.items() if recs is None] +
                         [(p, i) for p, recs in files.items() if recs for i, c in enumerate(recs[1:], start=1)
                          if len(c) < len(recs[0])])
    assert errors == want_errors

    got = sorted(tuple(r) for r in feeds.feed_csv_ingest(spark, base).collect())
    want = []
    for path, recs in files.items():
        if not recs or "/deal_changes/" not in path:
            continue
        head = recs[0]
        for i, cells in enumerate(recs[1:], start=1):
            if len(cells) < len(head):
                continue
            want.append((path, i, *[cells[head.index(n)] if n in head else "" for n in DEAL_CHANGES.names]))
    assert got == sorted(want)


def test_drift_union_matches_brute_force(spark, data_dir):
    files = {p: r for p, r in _files(data_dir).items() if r and "/forward_curves/" in p}
    names = sorted({n for recs in files.values() for n in recs[0]})
    union = feeds.feed_csv_drift_union(spark, f"{data_dir}/sf0.01")
    assert union.columns == ["path", "record_number", *names]
    want = []
    for path, recs in files.items():
        head = recs[0]
        for i, cells in enumerate(recs[1:], start=1):
            if len(cells) >= len(head):
                want.append((path, i, *[cells[head.index(n)] if n in head else None for n in names]))
    assert sorted(map(_sort_key, union.collect())) == sorted(map(_sort_key, want))


def _sort_key(row):
    return tuple((v is not None, "" if v is None else str(v)) for v in row)


def _parse(fmt, text):
    import datetime as dt
    try:
        return dt.datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None


def test_trade_listing_typing_matches_strptime(spark, data_dir):
    import datetime as dt
    files = {p: r for p, r in _files(data_dir).items() if r and "/trade_listing/" in p}
    want = []
    for path, recs in files.items():
        head = recs[0]
        for i, cells in enumerate(recs[1:], start=1):
            if len(cells) < len(head):
                continue
            get = dict(zip(head, cells)).get
            run = _parse("%d/%m/%Y %I:%M:%S %p", get("Run_Datetime", ""))
            val = _parse("%d/%m/%Y", get("Valuation_Date", ""))
            trade = _parse("%d-%b-%Y", get("Trade_Date", ""))
            qty = get("Quantity", "").replace(",", "")
            want.append((path, i, run, val.date() if val else None, trade.date() if trade else None,
                         int(qty) if qty.lstrip("-").isdigit() else None, get("Trader", "").lower()))
    got = []
    for r in feeds.parse_dirty_fields(spark, f"{data_dir}/sf0.01").collect():
        run = r.run_datetime.replace(tzinfo=None) if r.run_datetime and r.run_datetime.tzinfo else r.run_datetime
        got.append((r.path, r.record_number, run, r.valuation_date, r.trade_date, r.quantity, r.trader))
    assert sorted(map(_sort_key, got)) == sorted(map(_sort_key, want))
    assert any(w[3] is None for w in want) and all(isinstance(w[2], dt.datetime) for w in want if w[2])


def _num(text, kind):
    t = text.replace(",", "") if kind is float else text
    try:
        return kind(t) if t.strip() == t and t else None
    except ValueError:
        return None


def test_deal_changes_typing_matches_python(spark, data_dir):
    files = {p: r for p, r in _files(data_dir).items() if r and "/deal_changes/" in p}
    want = []
    for path, recs in files.items():
        head = recs[0]
        for cells in recs[1:]:
            if len(cells) < len(head):
                continue
            row = dict(zip(head, cells))
            run = _parse("%Y-%m-%d %H:%M:%S", row.get("Run_Datetime", ""))
            reval = _parse("%Y-%m-%d", row.get("Reval_Date", ""))
            want.append((run, reval.date() if reval else None, _num(row.get("Deal_Number", ""), int),
                         _num(row.get("Version", ""), int), _num(row.get("Notional", ""), float),
                         row.get("Comment", "")))
    got = [(r.run_datetime.replace(tzinfo=None) if r.run_datetime else None, r.reval_date, r.deal_number, r.version,
            r.notional, r.comment) for r in feeds.deal_changes_typed(spark, f"{data_dir}/sf0.01").collect()]
    assert sorted(map(_sort_key, got)) == sorted(map(_sort_key, want))


def test_forward_curves_latest_run_matches_python(spark, data_dir):
    files = {p: r for p, r in _files(data_dir).items() if r and "/forward_curves/" in p}
    rows = []
    for recs in files.values():
        head = recs[0]
        for cells in recs[1:]:
            if len(cells) >= len(head):
                row = dict(zip(head, cells))
                run = _parse("%Y-%m-%d %H:%M:%S", row.get("Run_Datetime", ""))
                val = _parse("%Y-%m-%d", row.get("Valuation_Date", ""))
                rows.append((run, val.date() if val else None, row.get("Source_Index_Name"), _num(row.get("Price", ""), float)))
    latest = {}
    for run, val, _, _ in rows:
        if run is not None:
            latest[val] = max(latest.get(val, run), run)
    want = [r for r in rows if r[0] is not None and r[0] == latest.get(r[1])]
    got = [(r.run_datetime.replace(tzinfo=None), r.valuation_date, r.source_index_name, r.price)
           for r in feeds.forward_curves(spark, f"{data_dir}/sf0.01").collect()]
    assert sorted(map(_sort_key, got)) == sorted(map(_sort_key, want))
