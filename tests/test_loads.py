"""Loads of file drops: what is read again, what a broken load leaves behind, and the audit of every file."""

import datetime as dt

import pytest

from desklake.plans import feeds
from desklake.schemas import DEAL_CHANGES
from desklake.sources.loads import ERRORS, HEADERS, TYPED, FeedStore, file_audit

MOD = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc)
NAMES = DEAL_CHANGES.names


def _drop(spark, **rows):
    """Made-up deal files: name -> identifiers of their records."""
    blank = "," * (len(NAMES) - 3)
    files = [(f"/in/deal_changes/{n}.csv", "\n".join([",".join(NAMES)] + [f",,{i}{blank}" for i in ids])) for n, ids in rows.items()]
    return spark.createDataFrame([(p, len(c), MOD, bytearray(c.encode())) for p, c in files],
                                 "path string, size long, modified timestamp, content binary")


def _held(store):
    deals = sorted((r.path[17:-4], r.record_number, r.deal_number) for r in store.read(TYPED).collect())
    return deals, store.read(HEADERS).count()


@pytest.fixture()
def store(spark, tmp_path):
    return feeds.feed_store(spark, str(tmp_path), feeds.DEAL_FEED)


def test_only_new_files_are_read_until_one_changes(spark, store):
    assert store.manifest() is None
    assert store.load(_drop(spark, a=[1, 2])) == "full"
    assert store.load(_drop(spark, a=[1, 2], b=[3, 3])) == "append"
    parts = {r.path[-5]: r.part for r in store.manifest().collect()}
    assert parts["a"] != parts["b"]
    assert _held(store) == ([("a", 1, 1), ("a", 2, 2), ("b", 1, 3), ("b", 2, 3)], 2)
    assert store.load(_drop(spark, a=[1, 2], b=[3, 3])) is None
    assert store.load(_drop(spark, a=[100, 200], b=[3, 3])) == "full"  # another size
    assert store.load(_drop(spark, b=[3, 3], c=[4])) == "full"
    assert _held(store) == ([("b", 1, 3), ("b", 2, 3), ("c", 1, 4)], 2)
    assert len({r.part for r in store.manifest().collect()}) == 1
    assert store.load(_drop(spark, b=[3, 3], c=[4]).limit(0)) == "full" and _held(store) == ([], 0)


@pytest.mark.parametrize("broken", [TYPED, ERRORS, HEADERS, "manifest"])
def test_a_load_that_breaks_off_is_repaired_by_the_next(spark, store, monkeypatch, broken):
    store.load(_drop(spark, a=[1]))
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stop(self, path, *args, **options):
        if f"/{broken}/" in path:
            raise RuntimeError("the session was lost")
        write(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", stop)
    with pytest.raises(RuntimeError):
        store.load(_drop(spark, a=[1], b=[2]))
    monkeypatch.undo()
    assert _held(store) == ([("a", 1, 1)], 1)
    assert store.load(_drop(spark, a=[1], b=[2])) == "append"
    assert _held(store) == ([("a", 1, 1), ("b", 1, 2)], 2)


def test_half_a_manifest_does_not_count(spark, store, tmp_path):
    store.load(_drop(spark, a=[1]))
    half = tmp_path / feeds.DEAL_FEED / "manifest" / "2"
    half.mkdir()
    (half / "part-00000.parquet").write_bytes(b"PAR1")
    assert _held(store) == ([("a", 1, 1)], 1)
    assert store.load(_drop(spark, a=[1], b=[2])) == "append" and _held(store)[1] == 2


def test_every_file_is_accounted_for(spark, tmp_path):
    files = [("a", b"A,B,C\n1,2,3\n4,5\n1,2,3\n"), ("b", b"C,A,x,B,y\n1,2,3,4,5\n"), ("c", b""), ("d", b"B\n"), ("e", b"\x00\n")]
    drop = spark.createDataFrame([(n, len(c), MOD, bytearray(c)) for n, c in files], "path string, size long, modified timestamp, content binary")
    store = FeedStore(spark, str(tmp_path), lambda records: feeds.ff.align(records, ["A", "B", "C"]))
    store.load(drop)
    got = {r.path: tuple(r)[1:] for r in file_audit(store, ["A", "B", "C"]).collect()}
    assert got == {"a": ("partial", 3, 2, 1, [], []), "b": ("loaded", 1, 1, 0, [], ["x", "y"]), "c": ("unreadable", 0, 0, 0, None, None),
                   "d": ("loaded", 0, 0, 0, ["A", "C"], []), "e": ("unreadable", 0, 0, 0, None, None)}


def test_typed_deals_equal_a_direct_read(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.001/feed_files.parquet")
    some = files.orderBy("path").limit(3)
    loaded = feeds.deal_changes_loaded(spark, [some, files], str(tmp_path)).drop("path", "record_number")
    want = feeds.deal_changes_typed(spark, f"{data_dir}/sf0.001")
    assert loaded.schema.names == want.schema.names
    assert sorted(map(str, loaded.collect())) == sorted(map(str, want.collect()))


def test_deal_book_takes_each_term_from_the_last_message_that_states_it(spark):
    columns = ["path", "record_number", *[f.name.lower() for f in DEAL_CHANGES.fields]]
    run = lambda day: dt.datetime(2023, 1, day, tzinfo=dt.timezone.utc)

    def message(n, deal, day, **terms):
        row = {"path": "/f", "record_number": n, "deal_number": deal, "run_datetime": day and run(day), **terms}
        return tuple(row.get(c, "" if c in ("portfolio", "trader", "currency", "action") else None) for c in columns)

    types = {f.name.lower(): f.dtype for f in DEAL_CHANGES.fields} | {"path": "string", "record_number": "int"}
    rows = [message(1, 7, 3, version=2, trader="", price=2.5, action="Amended"), message(2, 7, 1, version=1, trader="t1", price=1.0, portfolio="P"),
            message(3, 7, None, portfolio="Q", currency="EUR"), message(4, 8, 2, action="Cancelled"), message(5, None, 2)]
    got = {r.deal_number: r for r in feeds.deal_book_of(spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))).collect()}
    assert set(got) == {7, 8} and got[8].status == "cancelled" and got[8].portfolio is None and got[8].changed_columns == []
    deal = got[7]
    assert (deal.status, deal.version, deal.trader, deal.price, deal.portfolio, deal.currency, deal.messages) == ("live", 2, "t1", 2.5, "P", "EUR", 3)
    assert deal.changed_columns == ["portfolio", "price"] and deal.first_run.day == 1 and deal.last_run.day == 3
