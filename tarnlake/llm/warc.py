"""Web archives: write pages as WARC records, read archives back, join their segments.

A long payload is written in segments: a first record, then continuation
records that name the first one, their number and, in the last, the total
length. Reading groups records by their origin, whatever files they stand in,
orders them by number, checks the length and takes the chunked framing off.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32 << 10
CHUNK_CHARACTERS = 4096
RECORDS_A_FILE = 2000
_RECORD = ("page_id bigint, origin string, kind string, segment int, total bigint, digest string, "
           "length bigint, refers_to bigint, block binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(text: str) -> str:
    """Chunked transfer framing of a text; chunks end between characters."""
    parts = (text[i:i + CHUNK_CHARACTERS] for i in range(0, len(text), CHUNK_CHARACTERS))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; a ``ValueError`` if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:at])
        at += 2


def _segments(block: bytes, size: int) -> list[bytes]:
    """Pieces of at most ``size`` bytes, cut between UTF-8 characters."""
    pieces, at = [], 0
    while len(block) - at > size:
        end = at + size
        while block[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append(block[at:end])
        at = end
    return [*pieces, block[at:]]


def _record(fields: dict[str, object], block: bytes) -> str:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n{block.decode()}\r\n"


def page_records(page_id: int, url: str | None, html: str | None, response: int, segment_bytes: int) -> Iterator[str]:
    """Records of one page: its response in segments, or a revisit of page ``response``.

    Records are named by page id and payload, so pages that share an id by mistake stay apart.
    """
    payload = (html or "").encode()
    sha = payload_digest(payload)
    target = "".join(c if c > " " else "%20" for c in url or "") or None
    name = f"<urn:page:{page_id}:{sha}>"
    shared = {"WARC-Target-URI": target, "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response"}
    digest = {"WARC-Payload-Digest": f"sha1:{sha}"}
    if page_id != response:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **shared, **digest,
                       "WARC-Refers-To": f"<urn:page:{response}:{sha}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                      f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(html or "").encode()
    pieces = _segments(block, segment_bytes)
    numbered = len(pieces) > 1
    yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **shared, **digest,
                   "WARC-Segment-Number": 1 if numbered else None}, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{sha}:{number}>", "WARC-Target-URI": target,
                       "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece)


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``folder``.

    Of pages with equal payloads the one with the largest id is written as a
    response, the others as revisits of it. A null html is an empty payload.
    Rows without a page id cannot be named and are not written.
    """
    named = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha")).where("page_id is not null")
    last = named.groupBy("sha").agg(F.max("page_id").alias("response"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([
                    record for r in rows for record in page_records(r["page_id"], r["url"], r["html"], r["response"], segment_bytes)
                ], pa.string())], ["value"])

    (named.join(last, "sha").select("page_id", "url", "html", "response").mapInArrow(encode, "value string")
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_A_FILE).text(folder))


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a file, gzipped or not."""
    while content[:2] == b"\x1f\x8b":
        parts = []
        while content:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4:at]


def _page(name: str | None) -> int | None:
    return int(name.split(":")[2].rstrip(">")) if name else None


def _http(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}, body


def _payload(block: bytes) -> bytes:
    fields, body = _http(block)
    return unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, kind, refers_to, digest, length, payload) of every page in the archives of ``folder``.

    Segments are joined across files. A segment that is missing, a total
    length or a payload digest that does not agree fails the read and names
    the record. Revisits carry no payload of their own, only its digest and length.
    A page that was written several times comes back as often.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("origin", pa.string()), ("kind", pa.string()), ("segment", pa.int32()),
                            ("total", pa.int64()), ("digest", pa.string()), ("length", pa.int64()),
                            ("refers_to", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                out = []
                for fields, block in _records(content.as_py()):
                    kind, total = fields["warc-type"], fields.get("warc-segment-total-length")
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    revisit = kind == "revisit"
                    out.append({"page_id": _page(origin), "origin": origin, "kind": kind,
                                "segment": int(fields.get("warc-segment-number", 0)), "total": total and int(total),
                                "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                "length": int(_http(block)[0]["content-length"]) if revisit else None,
                                "refers_to": _page(fields.get("warc-refers-to")), "block": None if revisit else block})
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    records = files.mapInArrow(parse, _RECORD)
    whole = records.where("segment = 0").select("page_id", "kind", "refers_to", "digest", "length", F.array("block").alias("blocks"),
                                              F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("array<int>").alias("segments"))
    parts = (records.where("segment > 0").groupBy("origin").agg(
        F.first("page_id").alias("page_id"), F.max("digest").alias("digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.count_if(F.col("segment") == 1).alias("times"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("times", F.lit(1)).cast("int")))))
    parts = parts.select("page_id", F.lit("response").alias("kind"), F.lit(None).cast("bigint").alias("refers_to"), "digest",
                         F.lit(None).cast("bigint").alias("length"), F.col("parts.block").alias("blocks"), "total", F.col("parts.segment").alias("segments"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                payloads, lengths = [], []
                for row in part.to_pylist():
                    if row["kind"] == "revisit":
                        payloads.append(None)
                        lengths.append(row["length"])
                        continue
                    block = b"".join(row["blocks"])
                    if row["segments"] is not None and row["segments"] != list(range(1, len(row["segments"]) + 1)):
                        raise ValueError(f"page {row['page_id']}: segments {row['segments']} are not all there are")
                    if row["segments"] is not None and len(block) != row["total"]:
                        raise ValueError(f"page {row['page_id']}: {len(block)} bytes in segments, {row['total']} expected")
                    payload = _payload(block)
                    if row["digest"] and payload_digest(payload) != row["digest"]:
                        raise ValueError(f"page {row['page_id']}: payload digest differs")
                    payloads.append(payload)
                    lengths.append(len(payload))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "kind", "refers_to", "digest")), pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())],
                    ["page_id", "kind", "refers_to", "digest", "length", "payload"])

    return whole.unionByName(parts).mapInArrow(
        join, "page_id bigint, kind string, refers_to bigint, digest string, length bigint, payload binary")
