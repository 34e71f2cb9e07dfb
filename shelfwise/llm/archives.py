"""Web archives: one Zstandard frame per WARC record, with a dictionary per file.

A file starts with a skippable frame that holds the compression dictionary
and goes on with one frame per record.  Each archive is what one Spark task
wrote, so writing and reading spread over the cluster and a lost task is
simply run again.

Spark's text writer puts the frames into files: it writes a value's bytes as
they are and then the line separator.  A WARC record ends in CR LF CR LF, and
a frame whose last block holds these four bytes stores them uncompressed, so
they serve as the separator and the file holds whole frames and nothing else.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
DICTIONARY_FRAME = 0x184D2A5D
PLAIN_IN_URLS = "%!#$&'()*+,/:;=?@[]~"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The dictionary is trained on the first pages a task sees: enough to learn the markup
# that pages share.  It only affects the size of the archive, never its content.
DICTIONARY_BYTES = 16 * 1024
TRAINING_BYTES = 1024 * 1024

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC-Payload-Digest gives it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_parts(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record without its closing CR LF CR LF.

    A revisit keeps the HTTP header, whose Content-Length tells the size of
    the payload, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=PLAIN_IN_URLS)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    return "\r\n".join(lines).encode() + END + body


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples, or nothing where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary


def record_frame(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """The record and its closing CR LF CR LF as one frame that ends in just these bytes."""
    out = compressor.compressobj()
    frame = (out.compress(record) + out.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
             + out.compress(END) + out.flush(zstandard.COMPRESSOBJ_FLUSH_FINISH))
    if not frame.endswith(END):
        raise ValueError("the last block of the frame is not stored as it is")
    return frame


def _write_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    compressor, lead = None, b""
    for pages in batches:
        records = [record_parts(int(page_id), url, (html or "").encode(),
                                None if pd.isna(refers_to) else int(refers_to))
                   for page_id, url, html, refers_to
                   in zip(pages.page_id, pages.url, pages.html, pages.refers_to)]
        if records and compressor is None:
            samples = [record[:8192] for record in records[:TRAINING_BYTES // 8192]]
            dictionary = train_dictionary(samples)
            known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
            compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
            lead = dictionary_frame(dictionary)
        values = []
        for record in records:
            # The writer adds the last four bytes as its separator.
            values.append(lead + record_frame(compressor, record)[:-len(END)])
            lead = b""
        yield pd.DataFrame({"value": values})


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, NULL for that page itself.

    Only payloads that occur more than once are kept for the join, and the
    join is a plain one on the digest, so adaptive execution splits a payload
    that a large part of the pages share.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    copies = (pages.select("page_id", digest.alias("_digest")).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .filter("_n > 1").drop("_n"))
    return (pages.select("page_id", "url", "html", digest.alias("_digest"))
            .join(copies, "_digest", "left")
            .select("page_id", "url", "html",
                    F.when(F.col("_first") < F.col("page_id"), F.col("_first")).alias("refers_to")))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as Zstandard WARC files below ``path``.

    A NULL html is an empty payload, a NULL url gives a record without target.
    Of pages with equal payloads the one with the smallest page_id becomes a
    response and the others revisits of it.  Other columns are left out.
    page_id must be unique and not NULL.
    """
    (with_first_copy(pages).mapInPandas(_write_task, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", END.decode()).text(path))


def split_header(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, header fields by lower-case name, and what follows the header."""
    head, found, rest = block.partition(END)
    if not found:
        raise ValueError("the header has no end")
    first, *lines = head.decode().split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header line: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    return first, fields, rest


def read_record(record: bytes) -> tuple:
    """Validate one record and return its fields in the order of RECORD_SCHEMA."""
    if not record.endswith(END):
        raise ValueError("the record does not end in two line ends")
    first, warc, body = split_header(record[:-len(END)])
    if first != "WARC/1.1":
        raise ValueError(f"not a WARC/1.1 record: {first[:40]!r}")
    if int(warc["content-length"]) != len(body):
        raise ValueError(f"the record has {len(body)} bytes, its header tells {warc['content-length']}")
    _, http, payload = split_header(body)
    size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
    page_id = int(warc["warc-record-id"].removeprefix("<urn:page:").removesuffix(">"))
    if warc["warc-type"] == "revisit":
        if payload:
            raise ValueError("a revisit carries a payload")
        first_id = int(warc["warc-refers-to"].removeprefix("<urn:page:").removesuffix(">"))
        return page_id, warc.get("warc-target-uri"), "revisit", first_id, size, digest, None
    if len(payload) != size or payload_digest(payload) != digest:
        raise ValueError("the payload does not match its length or digest")
    return page_id, warc.get("warc-target-uri"), "response", None, size, digest, payload


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of one archive: the leading frame's dictionary, then one frame each."""
    if not archive:
        return
    magic, length = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = archive[8:8 + length]
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    rest = memoryview(archive)[8 + length:]
    window = 1 << 14
    while rest:
        out, parts, at = decompressor.decompressobj(), [], 0
        while not out.eof and at < len(rest):
            parts.append(out.decompress(rest[at:at + window]))
            at += window
        if not out.eof:
            raise ValueError("the last frame is cut off")
        yield b"".join(parts)
        rest = rest[min(at, len(rest)) - len(out.unused_data):]


def _read_task(keep_payload: bool):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for files in batches:
            for content in files.content:
                rows, size = [], 0
                for record in records_of(content):
                    row = read_record(record)
                    rows.append(row if keep_payload else (*row[:-1], None))
                    size += len(record) if keep_payload else 200
                    if size > 16_000_000:
                        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
    return read


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Read archives back, one row per record (columns of RECORD_SCHEMA).

    Every record's header, lengths and digest are checked; a damaged archive
    fails the job with the reason.  A revisit has no payload of its own.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(_read_task(keep_payload), RECORD_SCHEMA)
