"""Writing web pages as WARC records in Zstandard archives, and reading such archives.

An archive starts with a skippable frame that holds a dictionary; then each record is a frame of
its own, compressed with that dictionary. Short records compress well in this way and can still
be read one at a time. A payload that several pages share is stored once, in the record of the
page with the largest page_id; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import new_run_dir, shared_dir

#: Marks the skippable frame that holds the dictionary of an archive.
DICTIONARY_FRAME = 0x184D2A5D
#: Pages that a dictionary is made from, and its size in bytes.
SAMPLES, DICTIONARY_BYTES = 256, 32_768
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")
BLOCK = 1 << 18


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None,
           date: str) -> bytes:
    """A response record, or a revisit record if ``response`` is another page's id."""
    revisit = response != page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write an archive and return its number of records."""
    first = list(islice(records, SAMPLES))
    try:
        known = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too little to learn from: the records themselves serve
        known = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES].ljust(8, b"\0"),
                                              dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    frame = zstandard.ZstdCompressor().compress(known.as_bytes())
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame)
    compressor, written = zstandard.ZstdCompressor(level=3, dict_data=known), 0
    for one in chain(first, records):
        out.write(compressor.compress(one))
        written += 1
    return written


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The decoded records of an archive, holding one of them and a block of the file at a time."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    frame = source.read(struct.unpack("<I", head[4:])[0])
    if frame[:4] == zstandard.FRAME_HEADER:
        frame = zstandard.ZstdDecompressor().decompress(frame)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frame))
    rest = source.read(BLOCK)
    while rest:
        decoding, parts = decompressor.decompressobj(), []
        while True:
            parts.append(decoding.decompress(rest))
            if decoding.eof:
                break
            if not (rest := source.read(BLOCK)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)
        rest = decoding.unused_data or source.read(BLOCK)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """The values of ``RECORDS``; ValueError if headers, lengths or the digest are wrong."""
    head, parted, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if version != b"WARC/1.1" or not parted or missing:
        raise ValueError(f"not a WARC record, or without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a block of {length} bytes is announced, {len(rest) - 4} are there")
    http, parted, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http.split(b"\r\n")[1:])["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload isn't the one announced")

    def page(field: str) -> int | None:
        digits = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return (page("warc-record-id"), fields.get("warc-target-uri"), kind, size, digest,
            page("warc-refers-to"), payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every row of (page_id, url, html) to archives in ``folder``: path and records of each.

    ``folder`` is on storage that all executors share, by default a new one in the shared folder.
    A null html is an empty payload. Of pages with equal payloads the largest page_id is the
    response; rows that repeat it are responses too, and null ids come last. A task that is
    run again writes its archive again under the same name.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    shared_dir(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.unhex(F.sha1("html")))
    responses = pages.groupBy("digest").agg(F.max("page_id").alias("response")).checkpoint()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(page, url, html.encode(), response, date)
            for batch in batches for start in range(0, batch.num_rows, SAMPLES)
            for page, url, html, response in zip(
                *(batch[name].slice(start, SAMPLES).to_pylist() for name in ("page_id", "url", "html", "response")),
                strict=True))
        one = next(records, None)
        if one is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/{TaskContext.get().partitionId():05}.warc.zst"
        store.create_dir(base)
        unfinished = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished, compression=None) as out:
            written = write_archive(out, chain([one], records))
        store.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [written]})

    return pages.join(responses, "digest").mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, one task for each partition of ``archives``.

    See ``RECORDS`` for the columns; ``payload_bytes`` and ``payload_digest`` are those of the
    full payload in revisit records too, and ``refers_to`` is the page that has it. Raises if an
    archive is damaged.
    """

    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, base = fs.FileSystem.from_uri(path)
            with store.open_input_stream(base, compression=None) as source:
                parsed = map(parse_record, read_frames(source))
                while rows := list(islice(parsed, SAMPLES)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return archives.select("path").mapInArrow(read, RECORDS)
