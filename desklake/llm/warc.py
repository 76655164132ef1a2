"""WARC archives: write pages as records, read them back and reassemble segmented records.

A page becomes a ``response`` record whose HTTP body is sent in chunks. Pages with equal payloads are
stored once: the one with the smallest identifier is the response, the others ``revisit`` it. Blocks
longer than a segment continue in ``continuation`` records. Reading groups those by the identifier of
their first record, puts them in order, verifies the total length and takes the chunk framing away.

Files are written and committed by Spark's text writer, so a repeated task replaces its file whole, in
any store that Spark reaches. Each file is one gzip stream; its size follows the size of a shuffle
partition.

Defined results: a NULL payload is empty; identical rows of one page give identical records; an empty
table gives an empty result; extra columns are ignored. A missing segment or a wrong length is an error.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.stored import Stored, join_hot
from desklake.sources.tables import read_table

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: Shortest payload that a later copy refers to instead of repeating it.
REVISIT_BYTES = 0
END = b"\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: ten hexadecimal digits make eight base-32 digits."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _head(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a body."""
    parts = [b"%x\r\n%s\r\n" % (len(part), part) for part in (body[i:i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0" + END


def unchunked(framed: bytes) -> bytes:
    """The body without its chunk framing."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2:line + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk ends early")
        at = line + 4 + size


def records(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str,
            segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The page's records, without the blank lines that close each."""
    name = f"<urn:page:{page}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date,
            "WARC-Target-URI": None if url is None else "".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
            "Content-Type": "application/http;msgtype=response"}
    if refers_to is None:
        block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html;charset=utf-8", "Transfer-Encoding": "chunked"}) + chunked(payload)
    else:
        block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html;charset=utf-8", "Content-Length": len(payload)})
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            head = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{number}>", "WARC-Date": date,
                    "WARC-Segment-Origin-ID": name, "WARC-Payload-Digest": f"sha1:{digest}"}
        if len(parts) > 1:
            head["WARC-Segment-Number"] = number
        if number == len(parts) > 1:
            head["WARC-Segment-Total-Length"] = len(block)
        yield _head("WARC/1.1", head | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Archive ``page_id, url, html`` under ``path``."""
    data = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    payloads = pages.select("page_id", "url", data.alias("payload"), base32_sha1(data).alias("digest"), F.octet_length(data).alias("bytes"))
    same = ["digest", "bytes"]
    first = payloads.groupBy(*same).agg(F.min("page_id").alias("first"))
    refers = F.when((F.col("page_id") > F.col("first")) & (F.col("bytes") >= revisit_bytes), F.col("first"))
    known = join_hot(payloads, first, same, "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200).to_pylist()
                out = [r for row in rows for r in records(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (known.mapInArrow(work, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzip-compressed archive."""
    lines = gzip.GzipFile(fileobj=io.BytesIO(archive))
    while version := lines.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record doesn't start where the last one ends")
        head = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = lines.read(int(head["Content-Length"]))
        if lines.read(len(END)) != END:
            raise ValueError("a record has the wrong length")
        yield head, block


RECORD = ("type string, name string, refers_to string, digest string, origin string, number int, total long, block binary")
PAGE = "page_id long, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


def _fields(head: dict[str, str], block: bytes) -> dict:
    number = head.get("WARC-Segment-Number")
    return {"type": head["WARC-Type"], "name": head["WARC-Record-ID"], "refers_to": head.get("WARC-Refers-To"),
            "digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "number": number and int(number), "block": block,
            "origin": number and head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]),
            "total": int(head["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in head else None}


def _page(row: dict) -> dict:
    http, _, body = row["block"].partition(END)
    number = lambda name: name and int(name.strip("<>").split(":")[2])
    payload = unchunked(body) if b"Transfer-Encoding: chunked" in http else None
    size = len(payload) if payload is not None else int(http.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
    return {"page_id": number(row["name"]), "record_type": row["type"], "refers_to": number(row["refers_to"]),
            "digest": row["digest"], "payload_bytes": size, "payload": payload}


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def read_archives(spark: SparkSession, path: str, tables: Stored) -> DataFrame:
    """Every archived page: identifiers, record type and decoded payload (NULL for revisits)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held, size = [], 0
                for head, block in parse(archive.as_py()):
                    held.append(_fields(head, block))
                    size += len(block)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, _arrow_schema(RECORD))
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _arrow_schema(RECORD))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                yield pa.RecordBatch.from_pylist([_page(r) for r in batch.slice(at, 200).to_pylist()], _arrow_schema(PAGE))

    found = tables.keep(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(split, RECORD))
    parts = found.where("number IS NOT NULL").groupBy("origin", "digest").agg(
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        F.count("*").alias("n"), F.max(F.when(F.col("number") == 1, F.struct("type", "name", "refers_to"))).alias("first"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    whole = parts.select("first.*", "digest", joined.alias("block"), "total", F.explode(F.sequence(F.lit(1), (F.col("n") / F.size("parts")).cast("int"))))
    wrong = F.raise_error(F.concat(F.lit("segments of a record are missing: "), F.coalesce("name", F.lit("its first"))))
    whole = whole.withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(wrong.cast("binary")))
    columns = ["type", "name", "refers_to", "digest", "block"]
    return found.where("number IS NULL").select(*columns).unionByName(whole.select(*columns)).mapInArrow(decode, PAGE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back and describe each record by what was read."""
    tables = Stored(spark, "warc")
    path = f"{tables.root}/archives"
    write_archives(read_table(spark, folder, "pages"), path)
    digest = F.when(F.col("payload").isNull(), F.col("digest")).otherwise(base32_sha1(F.col("payload")))
    return read_archives(spark, path, tables).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
