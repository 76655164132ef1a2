"""URL rules and shards against plain Python versions of the same rules, empty tables and clashing columns included."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from desklake.llm import sharding, url_filters
from desklake.llm.stored import Stored

PAGES = "page_id long, url string, html string, host int, component string"


def plain_verdict(url):
    """Host, path, rule and verdict of an address, for pages without links."""
    _, found, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [r for r in url_filters.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)] if found else []
    if not fitting:
        return host, path, None, "allow"
    best = max(fitting, key=lambda r: len(r.host) + len(r.path))
    return host, path, best.host + best.path, best.verdict


def _judged(spark, rows):
    pages = spark.createDataFrame([(*r, None, 1, "x") for r in rows], PAGES)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, url_filters.RULES, Stored(spark, "test")).collect()}


def test_url_rules_fit_as_in_plain_python(spark):
    draw = random.Random(9)
    hosts = ["example.net", "EXAMPLE.com", "a.example.com", "notexample.com", "net", "x.org", "org", "É.org", "badnet", "example.com:80", ""]
    paths = ["", "/", "/en/", "/de/x", "/fr/", "/fr", "/EN/", "/de/?q=/fr/", "?a://b.net/", "#/en/", "/en\n/"]
    urls = [None, "", "net/", "://", "mailto:a@b.net", "http:/example.net/"] + [
        f"{draw.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    # One page an address, so that no verdict passes from one spelling to another.
    for at in range(0, len(urls), 60):
        rows = list(enumerate(urls[at:at + 60]))
        got = _judged(spark, rows)
        for i, url in rows:
            want = plain_verdict(url)
            assert got[i][:3] == want[:3], url
            if want[2]:
                assert got[i][3] == want[3], url
    assert _judged(spark, []) == {}


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_are_gapless_and_even(spark, shards):
    texts = [None, "", "é", "x" * 5000] + ["w" * (i % 90) for i in range(3000)]
    rows = [(i // 2 if i < 8 else i, t, "a", 7) for i, t in enumerate(texts)]  # some identifiers twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, virtual_slot int")
    tables = Stored(spark, "test")
    records = tables.keep(sharding.measured(docs, slots=512))
    sizes = tables.keep(sharding.slot_sizes(records))
    placed = sharding.place_records(records, tables.keep(sharding.assign_slots(sizes, shards)), sizes).collect()
    want = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in placed) == want
    places, loads = defaultdict(list), defaultdict(int)
    for r in placed:
        places[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert set(places) == set(range(shards)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    # No shard is ahead of another by more than the largest slot.
    assert max(loads.values()) - min(loads.values()) <= sizes.agg(F.max("bytes")).first()[0]


def test_no_documents_to_shard(spark):
    records = sharding.measured(spark.createDataFrame([], "doc_id long, text string"))
    sizes = sharding.slot_sizes(records)
    assert sharding.place_records(records, sharding.assign_slots(sizes), sizes).count() == 0


def test_archived_pages_match_a_plain_digest(spark, tmp_path):
    import base64
    import hashlib

    from desklake.llm import warc
    # Copies, NULL and empty pages, and one longer than a segment.
    html = {5: "<p>é</p>", 3: "<p>é</p>", 9: "<p>é</p>", 1: None, 2: "", 4: "x\r\n\r\nWARC/1.1\r\n", 7: "long " * 300_000}
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", t, 1, "x") for i, t in html.items()], PAGES)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    first = {}
    for i in sorted(html):
        first.setdefault(html[i] or "", i)
    want = {}
    for i, text in html.items():
        data, source = (text or "").encode(), first[text or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = (len(data), digest, "response" if source == i else "revisit", None if source == i else source)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == want
