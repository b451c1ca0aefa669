"""Web archives (WARC) of pages, and their captures in global order by an external index merge.

Pages are written as gzip-compressed WARC records, equal payloads only once. Reading an archive back
gives a run of index entries, sorted by URL key and time. The runs are merged like sorted files on
disk: each task takes one range of keys, opens that range in every run and merges them through a
loser tree, so its memory holds one batch of each run whatever the size of the range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.token_files import storage
from dealtrail.session import fresh_output, stored

_ENTRY = pa.schema([("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("path", pa.string()), ("offset", pa.int64())])
CAPTURE = "url_key string, time string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, path string, offset bigint"


def url_key(url: str) -> str:
    """Sort key of a URL: host parts in reverse, then path and query; no scheme, ``www`` or fragment."""
    try:
        parts = urlsplit(url.strip())
        host = re.sub(r"^www\d*\.", "", (parts.hostname or "").lower())
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str, time: str, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit that names the page with its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}", f"WARC-Date: {time}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    text = "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(text + block + b"\r\n\r\n", 1, mtime=0)


def records(source) -> Iterator[tuple[int, bytes]]:
    """(offset, uncompressed record) of every gzip member of a binary stream, one in memory at a time."""
    offset, data = 0, source.read(1 << 20)
    while data:
        member, size, out = zlib.decompressobj(wbits=31), 0, []
        while data and not member.eof:
            out.append(member.decompress(data))
            size += len(data) - len(member.unused_data)
            data = member.unused_data or source.read(1 << 20)
        if not member.eof:
            raise ValueError(f"the record at {offset} is cut off")
        yield offset, b"".join(out)
        offset += size


def entry(raw: bytes, path: str, offset: int) -> tuple:
    """The index entry of an uncompressed record; a response's payload must match its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, page = fields["WARC-Payload-Digest"].removeprefix("sha1:"), lambda k: int(fields[k][10:-1]) if len(fields.get(k, "")) > 11 else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload at {offset} of {path} is damaged")
    return url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To"), path, offset


def place(x: tuple) -> tuple:
    """Order of captures: URL key, time, page (null first), archive and offset."""
    return x[0], x[1], x[2] is not None, x[2] or 0, x[7], x[8]


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match, so the next item costs
    one comparison per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, n = runs, len(runs)
        self.heads = [self._next(k) for k in range(n)]
        self.losers = [0] * n
        winners = [0] * n + [*range(n)]
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.heads[a] <= self.heads[b] else (b, a)
        self.winner = winners[1] if n > 1 else 0

    def _next(self, k: int) -> tuple:
        item = next(self.runs[k], None)
        return (1,) if item is None else (0, place(item), k, item)

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[k := self.winner][0] == 0:
            yield self.heads[k][3]
            self.heads[k] = self._next(k)
            node = (k + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[k]:
                    k, self.losers[node] = self.losers[node], k
                node //= 2
            self.winner = k


def write_archives(pages: DataFrame, folder: str, least: int = 0, time: str = "1970-01-01T00:00:00Z", salts: int = 64) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; return their paths, stored.

    Of pages with equal payloads of at least ``least`` bytes the one with the largest page_id is a
    response and the others revisit it. Null html is an empty payload, a null url an empty one.
    ``time`` dates all records, unless the table has a string column ``captured_at``.
    """
    known = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
                         (F.col("captured_at") if "captured_at" in pages.columns else F.lit(time)).alias("time")).withColumn("digest", F.sha1("payload"))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(salts))
    parts = known.filter(F.length("payload") >= least).groupBy("digest", salt.alias("salt")).agg(F.max("page_id").alias("last"))
    last = parts.select("digest", "salt", F.max("last").over(Window.partitionBy("digest")).alias("response_id"))
    marked = known.withColumn("salt", salt).join(last, ["digest", "salt"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = storage(folder)
        files.create_dir(at)
        name, out = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for page, url, payload, when, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or files.open_output_stream(f"{at}/{name}", compression=None)
                out.write(record(page, url, when or time, payload, None if response == page else response))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stored(marked.select("page_id", "url", "payload", "time", "response_id").mapInArrow(write, "path string"), "archives")


def index_runs(archives: DataFrame, folder: str, batch_rows: int = 1024) -> DataFrame:
    """Read each archive and write its entries as a sorted run; return one row per batch of a run,
    stored: run (its path) and first (the batch's first URL key, time and page)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, at = storage(path)
                with files.open_input_stream(at, compression=None) as source:
                    entries = sorted((entry(raw, path, offset) for offset, raw in records(source)), key=place)
                run = f"{folder}/run-{uuid.uuid4().hex}.arrow"
                with files.open_output_stream(storage(run)[1], compression=None) as out, pa.ipc.new_file(out, _ENTRY) as writer:
                    for k in range(0, len(entries), batch_rows):
                        writer.write_batch(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*entries[k : k + batch_rows], strict=True), _ENTRY, strict=True)], schema=_ENTRY))
                firsts = entries[::batch_rows]
                yield pa.RecordBatch.from_pydict({"run": [run] * len(firsts), "url_key": [x[0] for x in firsts], "time": [x[1] for x in firsts], "page_id": pa.array([x[2] for x in firsts], pa.int64())})

    n = max(1, archives.count())
    return stored(archives.repartitionByRange(n, "path").mapInArrow(index, "run string, url_key string, time string, page_id bigint"), "runs")


def _run(path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """Entries of a run from ``low`` up to ``high``, reading a batch at a time."""
    files, at = storage(path)
    with files.open_input_file(at) as source:
        reader = pa.ipc.open_file(source)
        first = lambda k: place(next(zip(*(c[:1].to_pylist() for c in reader.get_batch(k).columns), strict=True)))
        start = max(0, bisect_left(range(reader.num_record_batches), low, key=first) - 1) if low else 0
        for k in range(start, reader.num_record_batches):
            for x in zip(*(c.to_pylist() for c in reader.get_batch(k).columns), strict=True):
                if high and place(x) >= high:
                    return
                if not low or place(x) >= low:
                    yield x


def merge_runs(runs: DataFrame, sample: int = 10_000) -> DataFrame:
    """All captures of the runs in global order: partition by partition, sorted by URL key and time.

    Key ranges are cut at quantiles of at most ``sample`` entries, which only balances the tasks; a
    URL with very many captures is cut by time and page as well.
    """
    spark = runs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = sorted((r[0], r[1], r[2] is not None, r[2] or 0, "", 0) for r in runs.orderBy(F.xxhash64("run", "url_key", "page_id")).limit(sample).select("url_key", "time", "page_id").collect())
    cuts = sorted({keys[len(keys) * k // n] for k in range(1, n)}) if keys else []
    bounds = [None, *cuts, None]
    ranges = F.explode(F.sequence(F.lit(0), F.lit(len(cuts)))).alias("range")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: dict[int, list[str]] = {}
        for batch in batches:
            for run, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                paths.setdefault(k, []).append(run)
        for k in sorted(paths):
            rows = []
            for x in LoserTree([_run(p, bounds[k], bounds[k + 1]) for p in sorted(paths[k])]):
                rows.append(x)
                if len(rows) == 4096:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ENTRY, strict=True)], schema=_ENTRY)

    return runs.select("run").distinct().select("run", ranges).repartitionByRange(len(cuts) + 1, "range").mapInArrow(merge, CAPTURE)


def archive_pages(pages: DataFrame, folder: str | None = None, least: int = 0) -> DataFrame:
    """Write ``pages`` as web archives and return their captures, read back and globally ordered.

    Columns: url_key, time, page_id, payload_bytes, payload_digest (base32 SHA-1), record_type,
    refers_to, path and offset of the record. An empty table gives no rows; repeated rows are
    records of their own; other columns of ``pages`` are ignored.
    """
    folder = folder or fresh_output(pages.sparkSession, "warc")
    return merge_runs(index_runs(write_archives(pages, folder, least), folder))
