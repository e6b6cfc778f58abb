"""Write pages to WARC archives and read archives back.

Archives are written and read by Spark's text source, so they can lie in any
store that Spark reaches, and a lost task leaves nothing behind.  Each task
writes one compressed file; archives without compression are read in splits.
Records are divided by the WARC version line.  The HTTP body is sent in chunks,
which are cut so that no payload can hold that line.

A record longer than ``SEGMENT_BYTES`` goes on in continuation records.  Reading
groups those by the record they began in, orders them by segment number,
compares the joined length with the announced total and decodes the chunks.
Records in one piece are decoded where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored
from shelfwise.session import shared_dir

VERSION = b"WARC/1.1\r\n"
SEGMENT_BYTES = 1 << 13
CHUNK_BYTES = 1 << 16
BATCH_ROWS = 64
LEAST_REVISIT_BYTES = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """HTTP chunked framing, with a cut inside every occurrence of the version line."""
    cuts, at = [0], payload.find(VERSION.strip())
    while at >= 0:
        cuts.append(at + 4)
        at = payload.find(VERSION.strip(), at + 4)
    pieces = [payload[i:min(i + CHUNK_BYTES, b)] for a, b in zip(cuts, [*cuts[1:], len(payload)], strict=True)
              for i in range(a, b, CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; a body that breaks off or is misframed raises an error."""
    pieces, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk without its end")
        if not size:
            return b"".join(pieces)
        pieces.append(body[line + 2:at])
        at += 2


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r"


def records(page: str | None, digest: str, size: int, refers_to: str | None, payload: bytes,
            segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """A page's records; each lacks the last line feed, which the text source adds.

    Every record has an id of its own.  Pages are named by their URI, which one without a key lacks.
    """
    name = f"<urn:uuid:{uuid4()}>"
    fields = {"WARC-Record-ID": name, "WARC-Payload-Digest": f"sha256:{digest}"}
    if page is not None:
        fields["WARC-Target-URI"] = f"page:{page}"
    if refers_to is not None:
        head = _HTTP + b"Content-Length: %d\r\n\r\n" % size
        yield _record("revisit", fields | {"WARC-Refers-To-Target-URI": f"page:{refers_to}"}, head)
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = _segments(block, segment_bytes)
    if len(parts) == 1:
        yield _record("response", fields, block)
        return
    yield _record("response", fields | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        yield _record("continuation", {
            "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number} | last, part)


def _segments(block: bytes, size: int) -> list[bytes]:
    return [block[i:i + size] for i in range(0, len(block), size)]


def plan_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """``(key, refers_to, digest, size, payload)`` of every row: of equal payloads the smallest key is the response.

    Payloads under ``LEAST_REVISIT_BYTES`` are never revisits.  A null payload is
    empty.  Rows that repeat the smallest key with the same payload are all
    responses, and so are equal payloads that all lack a key; a row without a key
    revisits a page that has one.
    """
    body = F.coalesce(column(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(column(key).alias("key"), body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    marked = stored(rows.groupBy("key", "digest").agg(F.max(F.octet_length("payload")).cast("long").alias("size")), "digests")
    firsts = marked.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest") \
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    planned = stored(marked.join(firsts, "digest", "left").select(
        F.col("key").alias("k"), F.col("digest").alias("d"), "size",
        F.when(~F.col("first").eqNullSafe(F.col("key")), F.col("first")).alias("refers_to")), "revisits")
    return rows.join(planned.hint("merge"), F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d"))) \
        .select("key", "refers_to", "digest", "size", "payload")


def write_archives(planned: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the rows of ``plan_revisits`` as archives into the new folder ``path``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for key, refers_to, digest, size, payload in _rows(batches):
                for record in records(_quoted(key), digest, size, _quoted(refers_to), payload, segment_bytes):
                    yield (record,)
        return _batches(rows(), pa.schema([("record", pa.binary())]))

    planned.mapInArrow(write, "record binary").select(F.col("record").cast("string")) \
        .write.option("compression", "gzip").text(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(x.as_py() for x in row)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of few rows, since a row may be as long as a segment or a page."""
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _quoted(key: object) -> str | None:
    return None if key is None else quote(str(key), safe="")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower().decode(): value.strip().decode() for name, _, value in pairs if value}


def read_segments(spark, path: str) -> DataFrame:
    """Every record of the archives under ``path``, with its block; ``number`` is 0 for records in one piece.

    A block that isn't as long as its record says raises an error.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (record,) in _rows(batches):
                if not record.strip():
                    continue
                head, _, block = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                size = int(fields["content-length"])
                if block[size:].strip(b"\r\n") or len(block) < size:
                    raise ValueError(f"record {fields.get('warc-record-id')} isn't {size} bytes long")
                yield (fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                       int(fields.get("warc-segment-number", 0)), fields["warc-type"],
                       fields.get("warc-target-uri"), fields.get("warc-payload-digest"), fields.get("warc-refers-to-target-uri"),
                       int(fields.get("warc-segment-total-length", 0)), block[:size])
        return _batches(rows(), _SEGMENT)

    text = spark.read.option("lineSep", VERSION.decode()).text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(
        parse, "origin string, number int, kind string, page string, digest string, refers_to string, total long, block binary")


_SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("kind", pa.string()), ("page", pa.string()),
                      ("digest", pa.string()), ("refers_to", pa.string()), ("total", pa.int64()),
                      ("block", pa.binary())])
_PAGE = pa.schema([("page", pa.string()), ("kind", pa.string()), ("digest", pa.string()),
                   ("refers_to", pa.string()), ("size", pa.int64()), ("payload", pa.binary())])


def read_archives(spark, path: str) -> DataFrame:
    """``(page, kind, digest, refers_to, size, payload)`` of every page in the archives.

    Segments are joined in order.  A missing segment, a wrong total length, bad
    framing or a payload that doesn't have its digest raises an error.
    ``payload`` is null for revisits, whose size comes from the HTTP header.
    """
    segments = read_segments(spark, path)
    whole = segments.where("number = 0").select(
        "origin", F.struct("kind", "page", "digest", "refers_to").alias("first"),
        F.array(F.struct(F.lit(1).alias("number"), "block")).alias("parts"),
        F.octet_length("block").cast("long").alias("length"))
    divided = segments.where("number > 0").groupBy("origin").agg(
        F.min_by(F.struct("kind", "page", "digest", "refers_to"), "number").alias("first"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("length"))
    joined = whole.unionByName(divided).select(
        "origin", "first.*", F.col("parts.number").alias("numbers"), F.col("parts.block").alias("blocks"), "length")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for origin, kind, page, digest, refers_to, numbers, blocks, length in _rows(batches):
                whole = b"".join(blocks)
                if numbers != list(range(1, len(numbers) + 1)) or len(whole) != length:
                    raise ValueError(f"segments of {origin} are missing or too short")
                head, _, body = whole.partition(b"\r\n\r\n")
                fields = _fields(head)
                if kind == "revisit":
                    yield page, kind, digest, refers_to, int(fields["content-length"]), None
                    continue
                payload = unchunked(body) if fields.get("transfer-encoding") == "chunked" else body
                if digest != f"sha256:{sha256(payload).hexdigest()}":
                    raise ValueError(f"payload of {origin} doesn't have its digest")
                yield page, kind, digest, refers_to, len(payload), payload
        return _batches(rows(), _PAGE)

    return joined.mapInArrow(decode, "page string, kind string, digest string, refers_to string, "
                                     "size long, payload binary")


def archive_and_read(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Archive all pages, read the archives back and tell what each page became: one row per row of ``pages``."""
    spark = pages.sparkSession
    path = shared_dir(spark, "archives")
    write_archives(plan_revisits(pages, key, payload), path)
    kind = pages.schema[key].dataType

    def number(name: str):
        return F.url_decode(F.regexp_extract(name, "^page:(.*)$", 1)).cast(kind)

    read = read_archives(spark, path)
    return read.select(number("page").alias(key), F.col("size").alias("payload_bytes"),
                       F.regexp_extract("digest", "^sha256:(.*)$", 1).alias("payload_digest"),
                       F.col("kind").alias("record_type"),
                       F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
