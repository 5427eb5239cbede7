"""Web archives: writing pages as WARC records, reading them back, and one index over all archives.

Every record is compressed by itself, so that one can be read from its offset without unpacking what
stands before it. Spark's text writer puts the compressed records into files of a bounded number, with
an empty compressed member, which unpacks to nothing, where it would end a line.
A page whose content was archived before becomes a revisit record, which refers to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BytesIO
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import looked_up, written
from fleethealth.llm.text import utf8

END = "\r\n\r\n"
#: What the text writer puts after each record: a compressed member without content.
_NOTHING = gzip.compress(b"", mtime=0)
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.schema(
    [
        ("url_key", pa.string()), ("captured", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("url", pa.string()),
        ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
        ("archive", pa.string()), ("offset", pa.int64()),
    ]
)
_DDL = (
    "url_key string, captured timestamp, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long"
)


def with_originals(pages: DataFrame, least_bytes: int = 100, captured: str | None = None) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``captured``, ``payload``, its ``bytes`` and ``digest``, and ``original``.

    ``original`` is the smallest id among pages with an equal payload of ``least_bytes`` or more; it is
    null on that page itself and on pages without equals. Null html is an empty payload. ``captured``
    names the column that has the time of capture. Where it is null, and without such a column, pages
    are dated by their ids, one second each from the start of 2000. Repeated rows are archived each.
    """
    by_id = F.timestamp_seconds(F.lit(946_684_800) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1_000_000_000)))
    time = F.coalesce(F.col(captured).cast("timestamp"), by_id) if captured else by_id
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", time.alias("captured"), payload.alias("payload")).withColumns(
        {"bytes": F.octet_length("payload").cast("long"), "digest": F.sha2(F.col("payload").cast("binary"), 256)}
    )
    equals = (
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
        .select(F.col("digest").alias("of"), "first_id")
    )
    found = looked_up(rows, written(equals, "payloads"), F.col("digest") == F.col("of"), "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return found.select(*rows.columns, original.alias("original"))


def _field(name: str, value: Column) -> Column:
    """A header line, without one for null; line breaks in values are escaped."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


@arrow_udf(T.BinaryType())
def _compressed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for records in batches:
        yield pa.array([gzip.compress(x.as_py(), 6, mtime=0) for x in records], pa.binary())


def write_archives(pages: DataFrame, path: str, records_per_file: int = 2000, captured: str | None = None) -> None:
    """Write one WARC record per page to compressed files under ``path``, dated by the column ``captured``."""
    rows = with_originals(pages, captured=captured)
    revisit = F.col("original").isNotNull()
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        _field("WARC-Profile", F.when(revisit, _PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length("response").cast("string")),
        F.lit("\r\n"), F.col("response"), F.lit(END),
    )
    packed = rows.withColumn("response", response).select(_compressed(utf8(record)).cast("string").alias("value"))
    packed.write.options(lineSep=_NOTHING.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=records_per_file).text(path)


def url_key(url: str | None) -> str:
    """A URL with its host name reversed, so that pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return url or ""
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n")[1:])


def _page(uri: str | None) -> int | None:
    name = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name else None


def read_record(archive: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Unpack the record at ``offset`` of an archive; also returns where the next one begins."""
    archive.seek(offset)
    member, parts = zlib.decompressobj(wbits=31), []
    while not member.eof:
        chunk = archive.read(_CHUNK)
        if not chunk:
            raise ValueError(f"the record at {offset} is cut off")
        parts.append(member.decompress(chunk))
    return b"".join(parts), archive.tell() - len(member.unused_data)


def read_archive(name: str, content: bytes) -> Iterator[dict]:
    """The captures of one archive; payloads are measured and digested as they stand in it.

    The archive is unpacked record by record, so memory follows its largest record. ``offset`` is the
    record's place in the file, from which ``read_record`` reads it.
    """
    archive, following = BytesIO(content), 0
    while following < len(content):
        at = following
        record, following = read_record(archive, at)
        if not record:
            continue
        head, _, response = record.partition(END.encode())
        fields = _headers(head)
        if len(response) != int(fields["Content-Length"]) + 4:
            raise ValueError(f"{name}: the record at {at} doesn't end where its length says")
        start = response.index(END.encode()) + 4
        payload, revisit = memoryview(response)[start:-4], fields["WARC-Type"] == "revisit"
        yield {
            "url_key": url_key(fields.get("WARC-Target-URI")), "url": fields.get("WARC-Target-URI"),
            "captured": datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc),
            "page_id": _page(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "payload_bytes": int(_headers(response[: start - 4])["Content-Length"]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "refers_to": _page(fields.get("WARC-Refers-To")), "archive": name, "offset": at,
        }


def _sort_key(capture: dict) -> tuple:
    return capture["url_key"], capture["captured"], capture["page_id"] is None, capture["page_id"] or 0, capture["archive"], capture["offset"]


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures per archive."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            captures = read_archive(path.rsplit("/", 1)[-1], content.as_py())
            yield pa.RecordBatch.from_pylist(sorted(captures, key=_sort_key), CAPTURE)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    The leaves are the runs. Each inner node keeps the loser of the match played there, so after the
    overall winner is taken, only the matches on its own path are played again: one comparison per level.
    """
    k = len(runs)
    if not k:
        return
    at = [0] * k

    def head(run: int) -> tuple:
        return (0, _sort_key(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (1, (), run)

    heads = [head(run) for run in range(k)]
    losers = [0] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
        return winner

    winner = play(1) if k > 1 else 0
    while not heads[winner][0]:
        yield runs[winner][at[winner]]
        at[winner] += 1
        heads[winner] = head(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what a key range got of every run. Slices arrive one after the other, each in order."""
    runs: list[list[dict]] = []
    last = None
    for batch in batches:
        for capture in batch.to_pylist():
            key = _sort_key(capture)
            if last is None or key < last:
                runs.append([])
            runs[-1].append(capture)
            last = key
    merged = list(merge_runs(runs))
    for start in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[start : start + 10_000], CAPTURE)


def capture_history(spark: SparkSession, path: str, captures_per_range: int = 50_000) -> DataFrame:
    """Every capture in the archives under ``path``, ordered by URL key and time.

    Each archive gives a sorted run. The runs are cut at common key ranges, which also split the
    captures of one much-visited URL, and each range's slices are merged. The ranges follow one
    another, so the partitions of the result make up one ordered history. An empty folder of archives
    gives an empty result.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(archives.mapInArrow(_sorted_runs, _DDL), "capture_runs")
    ranges = max(1, -(-runs.count() // captures_per_range))
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInArrow(_merged, _DDL)
