"""Web archives (WARC) of pages, and the captures of each URL in order.

Writing: pages with equal payloads are stored once; the others refer to that record. Spark's text writer
writes the records, so archives go wherever Spark can write.

Reading: each archive is parsed as it is decompressed and gives a run of captures sorted by URL key and time.
Spark deals the runs out by key range, and each range merges its parts of all runs with a loser tree. The
ranges one after another are the global order; a URL with very many captures spans several ranges.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.session import run_folder, stored

#: Most records of an archive file.
FILE_RECORDS = 5_000
NO_DATE = "1970-01-01T00:00:00Z"
_END = b"\r\n\r\n"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, captured_at: str | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped WARC files in ``folder``.

    Of rows whose payload (html in UTF-8, empty for null) is equal and has at least ``min_bytes`` bytes, those with the
    largest page_id hold it as ``response``; the others are ``revisit`` records of that page_id. ``captured_at`` names a
    timestamp column; without one, captures of a URL are told apart by page_id only.
    """
    time = F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(NO_DATE)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), F.coalesce(time, F.lit(NO_DATE)).alias("date"),
    ).withColumns({"digest": base32_sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    holders = stored(rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "holder"), "payload-holders")
    joined = rows.join(holders, "digest", "left")
    again = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("holder"), F.lit(">")))),
        field("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block)
    joined.select(record).write.option("lineSep", _END.decode()).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(folder)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped archive, holding one record at a time."""
    unzip, held, at = zlib.decompressobj(wbits=31), bytearray(), 0

    def more() -> bool:
        nonlocal unzip, at
        while at < len(archive) or unzip.unconsumed_tail:
            if unzip.eof:
                at -= len(unzip.unused_data)
                unzip = zlib.decompressobj(wbits=31)
            piece = unzip.unconsumed_tail or archive[at : at + (1 << 16)]
            if not unzip.unconsumed_tail:
                at += len(piece)
            if data := unzip.decompress(piece, 1 << 20):
                held.extend(data)
                return True
        return False

    while True:
        while (end := held.find(_END)) < 0:
            if not more():
                return
        lines = held[:end].decode("utf-8", "replace").split("\r\n")
        header = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        stop = end + 4 + int(header["content-length"])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("an archive ends within a record")
        yield header, bytes(held[end + 4 : stop])
        del held[: stop + 4]


def url_key(url: str | None) -> str:
    """A URL's sort key: host names from the top down, then the path in lower case, without scheme, ``www.`` and fragment."""
    rest = (url or "").partition("://")[2].partition("#")[0]
    cut = min((i for i in (rest.find("/"), rest.find("?")) if i >= 0), default=len(rest))
    host = rest[:cut].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:].lower() or "/") if host else ""


def _id(field: str | None) -> int | None:
    return int(text) if field and (text := field[len("<urn:page:") : -1]) else None


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures in order, with the archive's name. A payload that differs from its digest is an error."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            run = []
            for header, block in records(content.as_py()):
                head, _, payload = block.partition(_END)
                digest = header["warc-payload-digest"].removeprefix("sha1:")
                if header["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{name}: damaged payload of {header['warc-record-id']}")
                run.append((url_key(header.get("warc-target-uri")), header["warc-date"], _id(header["warc-record-id"]),
                            int(head.rpartition(b": ")[2]), digest, header["warc-type"], _id(header.get("warc-refers-to"))))
            run.sort(key=_order)
            yield _batch([(name, *x) for x in run], "run string, " + CAPTURE)


_TYPES = {"string": pa.string(), "long": pa.int64()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(f.split() for f in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), _TYPES[k]) for c, k in zip(columns, kinds)], names=list(names))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the later of two heads, so a step plays one path."""
    k = len(runs)
    places = [0] * k
    head = lambda i: (0, *_order(runs[i][places[i]]), i) if places[i] < len(runs[i]) else (1, i)
    heads, losers = [head(i) for i in range(k)], [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best][0] == 0:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for name, *capture in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(name, []).append(tuple(capture))
    for run in runs.values():
        run.sort(key=_order)  # one pass over a run that arrived in order
    out = []
    for capture in merge_runs(list(runs.values())):
        out.append(capture)
        if len(out) == 10_000:
            yield _batch(out, CAPTURE)
            out = []
    yield _batch(out, CAPTURE)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, ordered by URL key, time and page_id across the partitions."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = stored(files.mapInArrow(_runs, "run string, " + CAPTURE), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return their captures in order."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), folder)
    return read_captures(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
