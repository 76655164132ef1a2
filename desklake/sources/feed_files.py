"""Raw CSV feed files held as rows (path, size, modified, content): tokenise, log, align, union.

Only the tokenising is Python: one ``mapInPandas`` task parses each file's bytes with the standard
``csv`` module (quotes, doubled quotes, embedded commas and line breaks, CRLF or LF) and emits one
row per record with its cells and the file's header. Spark partitions the work by file, and every
later step -- lineage, error and header logs, alignment by header name, drift unions and typing --
is a native column expression over those rows, so nothing funnels through the driver.

Memory per task stays bounded: Arrow hands the tokenizer batches of at most
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default) of file content, or one larger
file on its own, and records are emitted in chunks of ``_ROWS_PER_CHUNK``.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from desklake.operators.contracts import Contract, parse_text

HEADER, DATA, ERROR = "header", "data", "error"

RECORD_SCHEMA = StructType([
    StructField("path", StringType()), StructField("size", LongType()), StructField("modified", TimestampType()),
    StructField("record_number", IntegerType()), StructField("cells", ArrayType(StringType())),
    StructField("header", ArrayType(StringType())), StructField("message", StringType()),
])

_ROWS_PER_CHUNK = 20_000
#: Stands for a lone carriage return while a file is parsed; Windows-1252 text can't contain it.
_LONE_RETURN = "\ue000"


def _cp1252_fallback(err: UnicodeDecodeError):
    # Bytes Windows-1252 leaves undefined map to the control character of the same code point.
    return "".join(chr(b) for b in err.object[err.start:err.end]), err.end


codecs.register_error("cp1252_passthrough", _cp1252_fallback)


def decode_cp1252(content: bytes) -> str:
    return content.decode("cp1252", errors="cp1252_passthrough")


def unreadable_reason(content: bytes | None) -> str | None:
    """Why a file cannot be read as text, or None: empty, or a NUL byte in its first line."""
    if not content:
        return "unreadable file: empty"
    if b"\x00" in content.split(b"\n", 1)[0]:
        return "unreadable file: binary content in the first line"
    return None


def parse_records(content: bytes) -> list[list[str]]:
    """CSV records of one file, fields of any length. LF or CRLF ends a record; a quoted line break and
    a carriage return of its own stay inside their value; blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    text = re.sub(r"\r(?!\n)", _LONE_RETURN, decode_cp1252(content))
    records = csv.reader(io.StringIO(text, newline=""))
    if _LONE_RETURN not in text:
        return [r for r in records if r]
    return [[cell.replace(_LONE_RETURN, "\r") for cell in r] for r in records if r]


def _tokenize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: list[tuple] = []
        for path, size, modified, content in zip(batch["path"], batch["size"], batch["modified"], batch["content"]):
            content = bytes(content) if content is not None else b""
            reason = unreadable_reason(content)
            if reason is not None:
                out.append((path, size, modified, None, None, None, reason))
                continue
            try:
                records = parse_records(content)
            except csv.Error as exc:
                out.append((path, size, modified, None, None, None, f"unreadable file: {exc}"))
                continue
            header = records[0] if records else []
            for i, cells in enumerate(records, start=1):
                message = None
                if i > 1 and len(cells) < len(header):
                    message = f"short record: {len(cells)} cells, header has {len(header)}"
                out.append((path, size, modified, i, cells, header, message))
                if len(out) >= _ROWS_PER_CHUNK:
                    yield pd.DataFrame(out, columns=RECORD_SCHEMA.fieldNames())
                    out = []
        if out:
            yield pd.DataFrame(out, columns=RECORD_SCHEMA.fieldNames())


def tokenize(files: DataFrame) -> DataFrame:
    """One row per record of every readable file (``record_number`` from 1, the header being 1),
    plus one row with NULL ``record_number`` per unreadable file."""
    return files.select("path", "size", "modified", "content").mapInPandas(_tokenize_batches, RECORD_SCHEMA)


def in_folder(files: DataFrame, folder: str | None) -> DataFrame:
    """Files of one feed, told apart by a folder name in the path."""
    return files if folder is None else files.where(F.col("path").contains(f"/{folder}/"))


def row_type() -> Column:
    return (F.when(F.col("record_number").isNull(), F.lit(ERROR))
            .when(F.col("record_number") == 1, F.lit(HEADER))
            .when(F.size("cells") < F.size("header"), F.lit(ERROR))
            .otherwise(F.lit(DATA)))


def lineage(records: DataFrame) -> DataFrame:
    """Every record with its file metadata and whether it is a header, data or error record."""
    return records.select("path", "size", "modified", "record_number", row_type().alias("row_type"),
                          F.when(row_type() == ERROR, F.col("message")).alias("message"))


def data_ordinal() -> Column:
    return (F.col("record_number") - 1).cast("int")


def error_log(records: DataFrame) -> DataFrame:
    """Unreadable files (record number NULL) and short records (their ordinal among data records)."""
    bad = records.where(row_type() == ERROR)
    return bad.select("path", F.when(F.col("record_number").isNotNull(), data_ordinal()).alias("record_number"),
                      "message")


def header_log(records: DataFrame) -> DataFrame:
    """One row per file: its header cells, NULL for an unreadable file."""
    return records.where(F.col("record_number").isNull() | (F.col("record_number") == 1)).select("path", "header")


def good_records(records: DataFrame) -> DataFrame:
    """Data records with at least as many cells as their header."""
    return records.where((F.col("record_number") > 1) & (F.size("cells") >= F.size("header")))


def cell(name: str, missing: Column) -> Column:
    """The cell under the header named exactly ``name``; ``missing`` when the file lacks that column."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int"))).otherwise(missing)


def align(records: DataFrame, names: list[str], missing: Column | None = None) -> DataFrame:
    """Good data records as ``path, record_number`` and one string column per name, matched by
    header name (never by position); a column the file lacks gets ``missing`` ('' by default)."""
    missing = F.lit("") if missing is None else missing
    return good_records(records).select("path", data_ordinal().alias("record_number"),
                                        *[cell(n, missing).alias(n) for n in names])


def header_union(records: DataFrame) -> list[str]:
    """Sorted union of every header name of these files. Collects only the distinct column names,
    a set bounded by the feed's layout, not by its size."""
    names = (records.where(F.col("record_number") == 1).select(F.explode("header").alias("n"))
             .distinct().collect())
    return sorted(r.n for r in names)


def drift_union(records: DataFrame) -> DataFrame:
    """All good data records of files whose headers differ, under the sorted union of their column
    names: NULL where a file lacks a column, ``''`` for an empty cell."""
    return align(records, header_union(records), missing=F.lit(None).cast("string"))


def type_aligned(aligned: DataFrame, contract: Contract, lower: bool = True) -> DataFrame:
    """Parse aligned text by the contract (unparseable text gives NULL) and name columns in lower case."""
    cols = []
    for f in contract.fields:
        if f.name in aligned.columns:
            e = parse_text(F.col(f.name), f) if f.dtype != "string" else F.col(f.name)
            cols.append(e.alias(f.name.lower() if lower else f.name))
    return aligned.select(*cols)


# ---- type inference for drifting files -------------------------------------------------------

_INT = r"^[+-]?[0-9]{1,9}$"
_LONG = r"^[+-]?[0-9]{1,18}$"
#: Identifiers too long for 64 bits stay text, so that no digit is lost.
_TOO_LONG = r"^[+-]?[0-9]{19,}$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
#: Candidate types from narrowest to widest; a column's type is the narrowest all its cells fit.
_TYPE_ORDER = ["int", "bigint", "double", "date", "timestamp", "boolean", "string"]


def _cell_type(v: Column) -> Column:
    t = F.trim(v)
    return (F.when(t.rlike(_INT), 0).when(t.rlike(_LONG), 1).when(t.rlike(_TOO_LONG), 6)
            .when(t.rlike(_DOUBLE), 2)
            .when(t.rlike(_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), 3)
            .when(t.rlike(_TIMESTAMP) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), 4).when(F.lower(t).isin("true", "false"), 5).otherwise(6))


def _common(a: str, b: str) -> str:
    if a == b:
        return a
    numeric = ["int", "bigint", "double"]
    if a in numeric and b in numeric:
        return numeric[max(numeric.index(a), numeric.index(b))]
    if {a, b} == {"date", "timestamp"}:
        return "timestamp"
    return "string"


def infer_union(records: DataFrame) -> DataFrame:
    """Union drifting files with each column's type inferred from all its cells (empty ones ignored),
    within a file as between files: integers widen to bigint and double, dates to timestamps, anything
    else mixed to string. Only the set of types per column reaches the driver."""
    good = good_records(records)
    cells = good.select("path", F.posexplode("header").alias("i", "name"), "cells").select(
        "path", "name", F.element_at("cells", (F.col("i") + 1).cast("int")).alias("v"))
    # One row per column (a set of at most seven type codes) reaches the driver, however many files.
    per_column = (cells.where(F.col("v") != "").groupBy("name")
                  .agg(F.collect_set(_cell_type(F.col("v"))).alias("types")).collect())
    names = header_union(records)
    common: dict[str, str] = {}
    for r in per_column:
        for code in r.types:
            t = _TYPE_ORDER[code]
            common[r.name] = t if r.name not in common else _common(common[r.name], t)

    def typed(name: str) -> Column:
        v = F.trim(cell(name, F.lit(None).cast("string")))
        t = common.get(name, "string")
        if t == "date":
            return F.try_to_date(v, "yyyy-MM-dd")
        if t == "timestamp":
            return F.coalesce(F.try_to_timestamp(F.concat(v, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
                              F.try_to_timestamp(F.concat(v, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        if t == "string":
            return cell(name, F.lit(None).cast("string"))
        return F.nullif(v, F.lit("")).try_cast(t)

    return good.select("path", data_ordinal().alias("record_number"), *[typed(n).alias(n) for n in names])

