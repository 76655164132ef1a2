"""Jobs over the raw CSV feeds: ingest with logs, typed deal changes, trade listing, forward curves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.functions import quality
from desklake.functions.numbers import round_columns
from desklake.operators import lookups, runs
from desklake.operators.contracts import Contract, parse_text
from desklake.operators.contracts import select_by_version as keep_fields_of_version
from desklake.schemas import DEAL_CHANGES, FORWARD_CURVES, TRADE_LISTING
from desklake.session import new_job_dir
from desklake.sources import feed_files as ff
from desklake.sources.loads import TYPED, FeedStore, file_audit
from desklake.sources.tables import read_table

DEAL_FEED, LISTING_FEED, CURVE_FEED = "deal_changes", "trade_listing", "forward_curves"


def feed_records(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Tokenised records of the feed files (all feeds, or those under ``folder``)."""
    return ff.tokenize(ff.in_folder(read_table(spark, base, "feed_files"), folder))


def feed_csv_ingest(spark: SparkSession, base: str, folder: str = DEAL_FEED,
                    names: list[str] | None = None) -> DataFrame:
    """A feed's data records aligned to its column contract by header name, all as text."""
    return ff.align(feed_records(spark, base, folder), names or DEAL_CHANGES.names)


def feed_csv_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every feed file with file metadata and its row type."""
    return ff.lineage(feed_records(spark, base))


def feed_csv_error_log(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable files and short records of the feed files."""
    return ff.error_log(feed_records(spark, base))


def feed_csv_header_log(spark: SparkSession, base: str) -> DataFrame:
    """The header of every feed file."""
    return ff.header_log(feed_records(spark, base))


def feed_csv_drift_union(spark: SparkSession, base: str, folder: str = CURVE_FEED) -> DataFrame:
    """All files of a feed under the union of their headers."""
    return ff.drift_union(feed_records(spark, base, folder))


def feed_csv_infer_union(spark: SparkSession, base: str, folder: str = CURVE_FEED) -> DataFrame:
    """All files of a feed under the union of their headers, with column types inferred and reconciled."""
    return ff.infer_union(feed_records(spark, base, folder))


def typed_rows(records: DataFrame, contract: Contract, missing: str | None = "") -> DataFrame:
    """``path, record_number`` and the contract's columns, typed and in lower case. Text columns that a file
    lacks hold ``missing``."""
    aligned = ff.align(records, contract.names, F.lit(missing).cast("string"))
    return aligned.select("path", "record_number", *[
        (F.col(f.name) if f.dtype == "string" else parse_text(F.col(f.name), f)).alias(f.name.lower()) for f in contract.fields])


def deal_changes_typed(spark: SparkSession, base: str) -> DataFrame:
    """New, amended and cancelled deal records typed by the feed contract."""
    return typed_rows(feed_records(spark, base, DEAL_FEED), DEAL_CHANGES).drop("path", "record_number")


def trade_listing_typed_of(records: DataFrame) -> DataFrame:
    """Trade-listing records typed, with ``path`` and ``record_number`` kept and trader ids lower-cased."""
    return typed_rows(records, TRADE_LISTING).withColumn("trader", F.lower("trader"))


def parse_dirty_fields(spark: SparkSession, base: str) -> DataFrame:
    """Trade-listing text typed: 12-hour run times, day-first and month-name dates, thousands
    commas, lower-case trader ids."""
    t = trade_listing_typed_of(feed_records(spark, base, LISTING_FEED))
    return t.select("path", "record_number", "run_datetime", "valuation_date", "trade_date", "quantity", "trader")


def trade_listing(spark: SparkSession, base: str) -> DataFrame:
    """Published trade listing: a missing valuation date comes from the run time; internal and
    external parties resolved by the dated party lookup; a failed lookup makes the row ERROR;
    freshness is the internal party's update stamp."""
    t = trade_listing_typed_of(feed_records(spark, base, LISTING_FEED))
    t = t.withColumn("valuation_date", F.coalesce("valuation_date", F.to_date("run_datetime")))
    parties = read_table(spark, base, "counterparties")
    t = lookups.effective_lookup(t, parties, "internal_party", "short_name", "valuation_date",
                                 {"internal_party_name": "long_name", "refdata_datetime": "last_updated_timestamp"})
    t = lookups.effective_lookup(t, parties, "external_party", "short_name", "valuation_date",
                                 {"external_party_name": "long_name"})
    checks = [("internal_party_name", "counterparties"), ("external_party_name", "counterparties")]
    t = t.withColumn("data_status_description",
                     quality.lookup_errors(checks, template="Look up of {col} on {table} failed\n"))
    return t.withColumn("data_status", quality.row_status("data_status_description", nonempty=True))


FORWARD_CURVE_COLUMNS = [f.name.lower() for f in FORWARD_CURVES.upto(1).fields]


def forward_curves_of(records: DataFrame) -> DataFrame:
    """Curve records typed by the feed contract, latest run per valuation date, ``Layer`` dropped."""
    union = ff.drift_union(records)
    typed = ff.type_aligned(union, FORWARD_CURVES.upto(1))
    return runs.latest_run(typed, ["valuation_date"], "run_datetime").select(*FORWARD_CURVE_COLUMNS)


def forward_curves(spark: SparkSession, base: str) -> DataFrame:
    """Prices per index and grid date from the latest run of each valuation date."""
    return forward_curves_of(feed_records(spark, base, CURVE_FEED))


def select_by_version(spark: SparkSession, base: str, version: int = 1) -> DataFrame:
    """Forward-curve records limited to the fields of a schema version (``Layer`` came in version 2)."""
    union = ff.drift_union(feed_records(spark, base, CURVE_FEED))
    present = union.withColumns({f.name: F.lit(None).cast("string")
                                 for f in FORWARD_CURVES.fields if f.name not in union.columns})
    return present.select("path", "record_number", *keep_fields_of_version(present, FORWARD_CURVES, version).columns)


def deal_changes(spark: SparkSession, base: str) -> DataFrame:
    """Published deal changes: latest run per date, both parties' names, desk attributes from the
    dated portfolio lookup (its trader replaces the feed's), status from that lookup, rounded amounts."""
    typed = deal_changes_typed(spark, base)
    latest = runs.latest_run(typed, ["reval_date"], "run_datetime").withColumnRenamed("trader", "source_trader")
    parties = read_table(spark, base, "counterparties")
    x = lookups.effective_lookup(latest, parties, "internal_bu", "short_name", "reval_date",
                                 {"internal_party_name": "long_name"})
    x = lookups.effective_lookup(x, parties, "external_bu", "short_name", "reval_date",
                                 {"external_party_name": "long_name"})
    x = lookups.effective_lookup_status(x, read_table(spark, base, "portfolio_attributes"), "portfolio", "portfolio",
                                        "reval_date", {"bench": "bench", "team": "team", "strategy": "strategy",
                                                       "trader": "trader"}, "portfolio_attributes")
    x = x.withColumnRenamed("portfolio_attributes_refdata_datetime", "refdata_datetime")
    return round_columns(x, ["notional"])


#: Every feed's contract, and how its file records become typed rows.
FEED_LOADS = {
    DEAL_FEED: (DEAL_CHANGES, lambda records: typed_rows(records, DEAL_CHANGES)),
    LISTING_FEED: (TRADE_LISTING, trade_listing_typed_of),
    CURVE_FEED: (FORWARD_CURVES.upto(1), lambda records: typed_rows(records, FORWARD_CURVES.upto(1), missing=None)),
}


def feed_store(spark: SparkSession, root: str, feed: str) -> FeedStore:
    """The typed table and logs of a feed kept under ``root``."""
    return FeedStore(spark, f"{root}/{feed}", FEED_LOADS[feed][1])


def load_feeds(spark: SparkSession, files: DataFrame, root: str) -> dict[str, FeedStore]:
    """The ingest job: bring the typed table and the logs of every feed in line with the current files."""
    stores = {feed: feed_store(spark, root, feed) for feed in FEED_LOADS}
    for feed, store in stores.items():
        store.load(ff.in_folder(files, feed))
    return stores


def deal_changes_loaded(spark: SparkSession, drops: list[DataFrame], root: str) -> DataFrame:
    """The typed deal changes after loading one file drop after the other."""
    store = feed_store(spark, root, DEAL_FEED)
    for files in drops:
        store.load(ff.in_folder(files, DEAL_FEED))
    return store.read(TYPED)


def feed_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Load the files of all feeds, and say of every file what was loaded, what was rejected and how its header
    departs from the feed's contract."""
    stores = load_feeds(spark, read_table(spark, base, "feed_files"), new_job_dir(spark, "feed_loads"))
    audits = [file_audit(store, FEED_LOADS[feed][0].names).withColumn("feed", F.lit(feed)) for feed, store in stores.items()]
    return reduce(DataFrame.unionByName, audits).select("path", "feed", "status", "records", "loaded", "rejected", "missing_columns",
                                                        "extra_columns")


def deal_book_of(messages: DataFrame) -> DataFrame:
    """The state of every deal after all its messages, whatever order the files came in.

    Files may lack columns, so each term comes from the last message that states it.
    """
    order = F.struct("run_datetime", "version", "tran_number", "path", "record_number")
    terms = ["version", "portfolio", "internal_bu", "external_bu", "trader", "trade_date", "instrument_type", "buy_sell", "notional",
             "price", "currency"]
    watched = ["portfolio", "external_bu", "trader", "notional", "price", "currency"]
    stated = lambda c: F.when((F.col(c).cast("string") != ""), order)
    first = [F.min_by(c, stated(c)).alias(f"first_{c}") for c in watched]
    deals = messages.where("deal_number IS NOT NULL").groupBy("deal_number").agg(
        F.max_by("action", order).alias("action"), *[F.max_by(c, stated(c)).alias(c) for c in terms], *first,
        F.min("run_datetime").alias("first_run"), F.max("run_datetime").alias("last_run"), F.count("*").alias("messages"))
    changed = F.array_compact(F.array(*[F.when(F.col(c) != F.col(f"first_{c}"), F.lit(c)) for c in watched]))
    status = F.when(F.col("action") == "Cancelled", "cancelled").otherwise("live")
    return deals.select("deal_number", status.alias("status"), *terms, "first_run", "last_run", "messages", changed.alias("changed_columns"))


def deal_book(spark: SparkSession, base: str) -> DataFrame:
    """Current terms and status of every deal in the deal-change files."""
    return deal_book_of(typed_rows(feed_records(spark, base, DEAL_FEED), DEAL_CHANGES))
