"""Web archives: WARC files of captured pages, and their index in capture order.

Equal payloads are stored once, and other captures revisit them. Each archive file yields
a run of index entries sorted by URL key and time; runs are merged with a loser tree, so
the index lists every page's captures in order. Payloads are never shuffled for it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import saved

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = (
    "url_key string, captured_at string, record_id string, url string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to string, file string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one WARC record per page to new files under ``path``.

    A file's payloads add up to ``file_bytes`` at most, unless it holds a single larger one.

    Of captures with equal payloads of ``min_revisit_bytes`` or more, the one with the
    largest id holds the payload and the others are revisit records that refer to it.
    NULL payloads are empty, NULL URLs are named after the record, and white space in URLs
    is escaped. Rows that repeat an id and payload are written each, all as the holder.
    An empty table has no records.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(url_column), F.format_string("urn:page:%s", F.col(id_column))).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
        _utc(captured_at).alias("date"),
    ).withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    holders = rows.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
    holders = saved(holders.filter("n > 1").select("digest", "holder"), "payload-holders")
    rows = rows.join(holders, "digest", "left")
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("id"))
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n", "size")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.format_string("\r\nWARC-Record-ID: <urn:page:%s>\r\nWARC-Date: %s", "id", "date"),
        F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.format_string(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:%s>", "holder")).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"),
        F.lit("\r\n\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
        # A record ends with two line ends; the text writer adds the last character.
        F.lit("\r\n\r"),
    )
    # Records of about the same size share files, and so many rows of a task that they fit one.
    room = F.lit(8192) * F.pow(F.lit(8), F.ceil(F.greatest(F.log(8.0, F.col("size") / 8192), F.lit(0.0)))).cast("long")
    number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    batch = F.concat_ws("-", room, F.floor(number / F.greatest(F.floor(F.lit(file_bytes) / room), F.lit(1))))
    rows.select(record.alias("value"), batch.alias("batch")).write.partitionBy("batch").option("lineSep", "\n").text(path)


def _utc(moment: Column) -> Column:
    """A time as ``yyyy-MM-ddTHH:mm:ssZ``, whatever the session's time zone."""
    seconds = F.floor(F.unix_micros(moment.cast("timestamp")) / 1_000_000)
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string")
    hour, minute, second = (F.pmod(F.floor(seconds / size), F.lit(count)) for size, count in ((3600, 24), (60, 60), (1, 60)))
    return F.format_string("%sT%02d:%02d:%02dZ", day, hour, minute, second)


def read_records(content: bytes, file: str) -> Iterator[tuple]:
    """The index entries of one archive file, each payload checked against its digest."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at) + 4
        version, *lines = content[at:head_end].decode("utf-8").split("\r\n")[:-2]
        if not version.startswith("WARC/"):
            raise ValueError(f"{file}: no record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        end = head_end + int(head["Content-Length"])
        payload_at = content.index(b"\r\n\r\n", head_end, end) + 4
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and hashlib.sha1(content[payload_at:end]).hexdigest() != digest:
            raise ValueError(f"{file}: the payload at byte {payload_at} differs from its digest")
        size = int(re.search(rb"Content-Length: (\d+)", content[head_end:payload_at])[1])
        url = head["WARC-Target-URI"]
        refers_to = head.get("WARC-Refers-To")
        record_id, refers_to = (x and x.removeprefix("<urn:page:").removesuffix(">") for x in (head["WARC-Record-ID"], refers_to))
        yield url_key(url), head["WARC-Date"], record_id, url, head["WARC-Type"], size, digest, refers_to, file, at, end + 4 - at
        at = end + 4


def url_key(url: str) -> str:
    """A URL with its host's labels reversed, so pages of one site sort together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each entry.

    Each inner place of the tree holds the run that lost there; equal entries come in the
    order of their runs.
    """
    count = len(runs)
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers = [-1] * count
    winner = -1
    for run in range(count):
        place = (run + count) // 2
        while place and losers[place] >= 0:
            if beats(losers[place], run):
                run, losers[place] = losers[place], run
            place //= 2
        losers[place] = run
        winner = run if not place else winner
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        place = (winner + count) // 2
        while place:
            if beats(losers[place], winner):
                winner, losers[place] = losers[place], winner
            place //= 2


def capture_index(spark: SparkSession, path: str, range_entries: int = 100_000) -> DataFrame:
    """Read archives into their index, ordered by URL key, capture time and record id.

    Runs are merged in ranges of about ``range_entries`` entries, each in a task of its own.

    One row per record, with its place in the archives. ``payload_bytes`` and
    ``payload_digest`` are those of the full payload, for revisits too; ``refers_to`` names
    the record that holds it. Archives without records give an empty index.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                entries = sorted(read_records(content.as_py(), file), key=lambda e: e[:3])
                if entries:
                    yield _batch(entries, schema)

    schema = T.StructType.fromDDL(ENTRY)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = saved(files.mapInArrow(runs, schema), "capture-runs")

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(entry[8], []).append(entry)
        merged, part = merge_runs(list(found.values())), []
        for entry in merged:
            part.append(entry)
            if len(part) == 10_000:
                yield _batch(part, schema)
                part = []
        if part:
            yield _batch(part, schema)

    key = ["url_key", "captured_at", "record_id"]
    ranges = max(-(-entries.count() // range_entries), spark.sparkContext.defaultParallelism)
    return entries.repartitionByRange(ranges, *key).sortWithinPartitions("file", *key).mapInArrow(merge, schema)


def _batch(entries: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.field(i).type) for i, c in enumerate(zip(*entries))], names=kinds.names)
