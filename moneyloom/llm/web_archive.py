"""Write web pages as WARC archives and assemble captures from archives.

A capture is a transaction of three records: the request, the response (or a
revisit that points to an equal response) and metadata.  The records name each
other in ``WARC-Concurrent-To``: here request and metadata name the response, in
other archives the response may name its request or metadata name the request.
Reading follows the links either way and joins the records into one nested row.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.llm import files, tables as T
from moneyloom.sources import layers
from moneyloom.sources.tables import read_table

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_type string, record_id string, concurrent_to array<string>, target_uri string, captured_at string, "
    "status int, payload_bytes long, payload_digest string, payload binary, fields map<string,string>"
)
_HTTP = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_LENGTH = re.compile(rb"(?i)\r\ncontent-length: *(\d+)")


def _record(kind: str, record_id: str, headers: dict[str, str | None], block: bytes, stamp: str) -> bytes:
    """One record, compressed on its own so that readers can start at any record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {stamp}"]
    lines += [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace")
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _capture(page_id: int | None, url: str | None, html: str, first: tuple[int, str | None] | None, stamp: str) -> bytes:
    """The records of one page; ``first`` is the page whose response holds the same payload."""
    payload = html.encode("utf-8", "replace")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    try:
        parts = urlsplit(uri or "")
        host, path = parts.netloc, (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        host, path = "", "/"
    main, http = f"urn:uuid:{uuid.uuid4()}", "application/http; msgtype="
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "Content-Type": http + "response"}
    fields = [] if page_id is None else [f"page-id: {page_id}"]
    if first is None:
        response = _record("response", main, about, head + payload, stamp)
    else:
        fields.append(f"refers-to-page: {first[0]}")
        to = first[1] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", first[1])
        response = _record("revisit", main, about | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To-Target-URI": to}, head, stamp)
    tied = {"WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{main}>"}
    ask = f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode("utf-8", "replace")
    return b"".join([
        _record("request", f"urn:uuid:{uuid.uuid4()}", tied | {"Content-Type": http + "request"}, ask, stamp), response,
        _record("metadata", f"urn:uuid:{uuid.uuid4()}", tied | {"Content-Type": "application/warc-fields"},
                "".join(f"{x}\r\n" for x in fields).encode(), stamp),
    ])


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write every page as a capture into archives under ``folder``; returns the stored list of files.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest ``page_id`` is stored whole and the others as revisits of
    it.  Rows that repeat that page's id and payload are stored whole too.  A
    null html is an empty payload; a null url or id is left out.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.when(F.octet_length(html) >= revisit_bytes, F.sha1(html.cast("binary"))).alias("_digest"))
    equal = pages.where("_digest is not null").groupBy("_digest").agg(F.count("*").alias("_n"), F.max(F.struct("page_id", "url")).alias("_first"))
    equal = T.stored(equal.where("_n > 1 and _first.page_id is not null").drop("_n"), "equal-payloads")
    again = F.when(~F.col("page_id").eqNullSafe(F.col("_first.page_id")), F.col("_first"))
    rows = pages.join(equal, "_digest", "left").select("page_id", "url", "html", again["page_id"].alias("first_id"), again["url"].alias("first_url"))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, n = files.new_name(folder, ".warc.gz"), 0
        out: BinaryIO | None = None
        for batch in batches:
            for page, url, text, first, first_url in zip(*(batch[c].astype(object).array for c in batch), strict=True):
                out = out or files.create(path)
                source = None if pd.isna(first) else (int(first), first_url)
                out.write(_capture(None if pd.isna(page) else int(page), url, text, source, stamp))
                n += 1
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "captures": [n]})

    return T.stored(rows.mapInPandas(write, "path string, captures long"), "archive-list")


def parse_records(source: BinaryIO, payloads: bool = False) -> Iterator[tuple]:
    """Records of one archive, read in order; see ``RECORDS`` for the columns."""
    with gzip.open(source) as data:
        while line := data.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            head = _headers(data)
            block = data.read(int(head["content-length"]))
            kind, status, size, digest, payload, fields = head["warc-type"], None, None, None, None, None
            if kind in ("response", "revisit") and (http := _HTTP.match(block)):
                status = int(http[1])
                top, _, body = block.partition(b"\r\n\r\n")
                if kind == "response":
                    size, digest, payload = len(body), hashlib.sha1(body).hexdigest(), body if payloads else None
                elif length := _LENGTH.search(top):
                    size = int(length[1])
            if kind == "revisit":
                digest = _hex_digest(head.get("warc-payload-digest", ""))
            if kind == "metadata":
                fields = {k: v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").splitlines()) if k}
            tied = [x.strip("<> ") for x in head.get("warc-concurrent-to", "").split("\n") if x]
            yield (kind, head["warc-record-id"].strip("<>"), tied, head.get("warc-target-uri"),
                   head["warc-date"], status, size, digest, payload, fields)


def _headers(data: BinaryIO) -> dict[str, str]:
    """Header fields by lower-case name; the values of a repeated field stand on lines of their own."""
    found: dict[str, str] = {}
    while (line := data.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        found[name] = f"{found[name]}\n{value}" if name in found else value
    return found


def _hex_digest(labelled: str) -> str | None:
    """A SHA-1 digest in hex, from its usual base 32 or from hex; null for other digests."""
    name, _, value = labelled.partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return None
    try:
        return (base64.b32decode(value.upper()) if len(value) == 32 else bytes.fromhex(value)).hex()
    except ValueError:
        return None


def read_records(listed: DataFrame, payloads: bool = False) -> DataFrame:
    """All records of the listed archives, each archive in a task of its own."""
    names = [c.split()[0] for c in re.sub(r"<.*?>", "", RECORDS).split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows: list[tuple] = []
                held = 0
                for row in parse_records(files.open_at(path), payloads):
                    rows.append(row)
                    held += 500 + len(row[8] or b"")
                    if held > 8_000_000:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    return listed.select("path").repartition(max(1, listed.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"status": "Int32", "payload_bytes": "Int64"})


def _parts(records: DataFrame, main: DataFrame) -> DataFrame:
    """Requests and metadata with the ``capture`` they belong to: the record id of its response or revisit."""
    apart = records.where(F.col("record_type").isin("request", "metadata")).select("record_id", "record_type", "target_uri", "fields", "concurrent_to")
    reached = main.select("record_id", "concurrent_to", F.col("record_id").alias("capture"))
    named = F.explode(F.array_union(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>")))).alias("_id")
    found: list[DataFrame] = []
    # Each round reaches the records one link further away; archives written here need one.
    while not found or not (apart.isEmpty() or reached.isEmpty()):
        owners = reached.select(named, "capture").groupBy("_id").agg(F.min("capture").alias("capture"))
        met = apart.select("*", named).join(owners, "_id")
        values = [F.first(c).alias(c) for c in ("record_type", "target_uri", "fields", "concurrent_to")]
        reached = T.stored(met.groupBy("record_id").agg(F.min("capture").alias("capture"), *values), "capture-parts")
        found.append(reached)
        apart = apart.join(reached, "record_id", "left_anti")
    return reduce(DataFrame.unionByName, found)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with its request and metadata where the archives hold them.

    Of several requests the one with the smallest record id is given.  Several
    metadata records are merged, that with the smallest id first; where they
    repeat a field the first value counts.  A request or metadata record that
    names several captures goes to the one with the smallest id.  Responses that
    aren't HTTP, such as name lookups, are no captures.
    """
    main = records.where("record_type = 'revisit' OR record_type = 'response' AND status IS NOT NULL")
    parts = _parts(records, main)
    request = F.when(F.col("record_type") == "request", F.struct("record_id", "target_uri"))
    metadata = F.when(F.col("record_type") == "metadata", F.struct("record_id", F.map_entries("fields").alias("fields")))
    parts = parts.groupBy(F.col("capture").alias("record_id")).agg(F.min(request).alias("request"), F.sort_array(F.collect_list(metadata)).alias("_metadata"))
    merged = F.aggregate(
        "_metadata", F.create_map().cast("map<string,string>"),
        lambda held, more: F.map_concat(held, F.map_filter(F.map_from_entries(more["fields"]), lambda name, _: ~F.map_contains_key(held, name))))
    parts = parts.select("record_id", "request", F.when(F.size("_metadata") > 0, F.struct(F.col("_metadata")[0]["record_id"].alias("record_id"), merged.alias("fields"))).alias("metadata"))
    response = F.struct("record_type", "target_uri", "captured_at", "status", "payload_bytes", "payload_digest", "payload")
    return main.select("record_id", response.alias("response")).join(parts, "record_id", "left")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list the captures: size, digest, and which page a revisit refers to."""
    listed = write_archives(read_table(spark, data_dir, "pages"), layers.fresh_run_dir(spark, "web-archive"))
    captures = assemble_captures(T.stored(read_records(listed), "archive-records"))
    fields = F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), F.col("response.payload_bytes"), F.col("response.payload_digest"),
        F.col("response.record_type"), fields["refers-to-page"].cast("long").alias("refers_to"))
