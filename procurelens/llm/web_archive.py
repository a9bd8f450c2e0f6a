"""WARC archives of crawled pages and their merged capture index.

Spark writes the archives: every row of a text file is one record, and the line
separator is the end of a record, so each file is a valid ``.warc.gz`` series.
A page whose payload was stored before becomes a revisit record that refers to
it.  Reading them back gives one index row per record.  Each archive's rows are
sorted on their own; the sorted runs are then shuffled by key range and merged
with a loser tree, which yields capture histories in global order of URL key,
capture time and page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.session import fresh_work_path

RECORDS_PER_FILE = 1000
DEFAULT_DATE = "1970-01-01T00:00:00Z"
_INDEX = ("url_key string, captured_at string, page_id bigint, url string, record_type string, "
          "refers_to bigint, payload_bytes bigint, payload_digest string")
_SCHEMA = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                     ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: every five hex digits are 20 bits, that is, four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * part, 5), 16, 32), 4, "0")
             for part in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(name), value, F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def write_archives(pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write one WARC record per row of ``page_id, url, html`` (and ``captured_at``, if there).

    Of rows with equal payloads of at least ``min_payload`` bytes, those with the
    smallest ``page_id`` are responses and the others revisit it; smaller
    payloads are all responses.  A null ``html`` is an empty payload, and rows
    without an id are responses.  Other columns are not read.
    """
    date = (F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns
            else F.lit(None).cast("string"))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(date, F.lit(DEFAULT_DATE)).alias("date"), F.coalesce("html", F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    digests = rows.select("page_id", F.sha1(payload).alias("digest"),
                          F.octet_length("html").alias("size")).where("page_id is not null")
    digests = digests.where(F.col("size") >= min_payload)
    owners = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .where("refers_to < last").drop("last"))
    revisits = (digests.join(owners, "digest").where("page_id > refers_to")
                .groupBy("page_id", "digest").agg(F.min("refers_to").alias("refers_to")))
    marked = (rows.withColumn("digest", F.sha1(payload))
              .join(revisits, ["page_id", "digest"], "left"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = _lines(
        ("WARC/1.1", F.lit("")), ("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID: ", F.concat(F.lit("<urn:page:"), page, F.lit(">"))),
        ("WARC-Date: ", F.col("date")), ("WARC-Target-URI: ", F.col("url")),
        ("WARC-Payload-Digest: sha1:", base32_sha1(payload)),
        ("WARC-Refers-To: ", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile: ", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type: ", F.lit("application/http;msgtype=response")),
        ("Content-Length: ", F.octet_length(block).cast("string")))
    # The writer adds the second of the two line breaks that end a record.
    (marked.select(F.concat(head, F.lit("\r\n"), block, F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive."""
    place = 0
    while place < len(archive):
        end = archive.index(b"\r\n\r\n", place)
        version, *lines = archive[place:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {place}")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield headers, archive[end + 4:end + 4 + size]
        place = end + 4 + size + 4


def url_key(url: str | None) -> str:
    """Sort-friendly form of a URL: reversed host, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){path.lower()}"


def _index_row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if headers["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")

    def number(name: str) -> int | None:
        return int(headers.get(name, "").removeprefix("<urn:page:").rstrip(">") or 0) if \
            headers.get(name, "<urn:page:>") != "<urn:page:>" else None

    url = headers.get("WARC-Target-URI")
    return {"url_key": url_key(url), "captured_at": headers["WARC-Date"],
            "page_id": number("WARC-Record-ID"), "url": url, "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest}


def _key(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index row per record; the rows of each archive are sorted by key."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [_index_row(*record) for record in parse_records(gzip.decompress(content.as_py()))]
                yield pa.RecordBatch.from_pylist(sorted(rows, key=_key), schema=_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(index, _INDEX)


class LoserTree:
    """Merges sorted runs with one comparison per level and row.

    Inner nodes keep the run that lost there; the overall winner is on top.
    """

    def __init__(self, runs: list[Iterator[dict]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, left: int, right: int) -> bool:
        if self.heads[left] is None or self.heads[right] is None:
            return self.heads[right] is None
        return _key(self.heads[left]) <= _key(self.heads[right])

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                run, self.losers[node] = self.losers[node], run
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.heads[self.losers[0]] is not None:
            run = self.losers[0]
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def merge_index(index: DataFrame) -> DataFrame:
    """The index rows in global order of URL key, capture time and page.

    Ranges are cut on the whole key, so one URL with very many captures spans
    several tasks.  A task receives pieces of sorted runs one after another; a
    new run starts wherever the key falls.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[dict]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if not runs or _key(row) < _key(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        merged: list[dict] = []
        for row in LoserTree([iter(run) for run in runs]):
            merged.append(row)
            if len(merged) == 10_000:
                yield pa.RecordBatch.from_pylist(merged, schema=_SCHEMA)
                merged = []
        yield pa.RecordBatch.from_pylist(merged, schema=_SCHEMA)

    return index.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, _INDEX)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and merge their index."""
    path = fresh_work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    index = stored(read_archives(spark, path), "capture-runs")
    return merge_index(index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                     "refers_to", "url_key", "captured_at")
