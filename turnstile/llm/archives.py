"""WARC archives in Zstandard: one frame for each record, one dictionary for each file.

An archive starts with a skippable frame that holds the dictionary; each record
is a frame of its own, so a reader can start at any of them. Spark's text writer
puts the frames into files, with an empty skippable frame between lines, so
files appear only when a task has succeeded, on any file system Spark can write.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import in_slices, stored

DICTIONARY_MAGIC, EMPTY_FRAME = 0x184D2A5D, b"P*M\x18\0\0\0\0"
SAMPLE_ROWS, DICTIONARY_BYTES = 400, 64 << 10  # the dictionary is made from so many payloads
ARCHIVE_BYTES = 16 << 20                       # payload of an archive, about
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_NO_ID = 1 << 127
_WINDOW = 16 << 10  # bytes given to the decoder at once, since it copies what it leaves
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A record's URI; the page's id is in it."""
    return f"<urn:uuid:{UUID(int=_NO_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(uri: str) -> int | None:
    number = UUID(uri[10:-1]).int
    return None if number >= _NO_ID else number - (1 << 64) * (number >> 63)


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A response record, or a revisit record (HTTP headers only) if ``original`` is given."""
    http = _HTTP.format(len(payload)).encode()
    block = http if original is not None else http + payload
    target = "".join((url or "").split()) or "about:blank"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(original)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = text.decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(record: bytes) -> dict | None:
    """Check a record's version, lengths and payload digest, and give its parts.

    None for records that hold no page, such as those that describe the archive.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    length = int(fields["content-length"])
    if not found or not version.startswith("WARC/1.") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"broken record: {version[:20]!r} with {len(rest)} bytes for {length}")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_headers(http)[1]["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} is not the one that its headers tell of")
    original = fields.get("warc-refers-to")
    return {"page_id": page_of(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": page_of(original) if original else None,
            "payload": payload if fields["warc-type"] == "response" else None}


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each frame."""
    decoder, at, view = zstandard.ZstdDecompressor(), 0, memoryview(data)
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and not at:
                dictionary = data[8:8 + size]
                if dictionary.startswith(_FRAME_MAGIC):  # it may be compressed itself
                    dictionary = decoder.decompressobj().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts, end = decoder.decompressobj(), [], at
        while not frame.eof:
            if end >= len(data):
                raise ValueError(f"the frame at byte {at} is cut off")
            parts.append(frame.decompress(view[end:end + _WINDOW]))
            end = min(len(data), end + _WINDOW)
        yield b"".join(parts)
        at = end - len(frame.unused_data)


def make_dictionary(samples: list[bytes]) -> bytes:
    """Trained on the samples, or their beginnings if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(s[:2048] for s in samples)[:DICTIONARY_BYTES]


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [(html or "").encode("utf-8", "replace") for html in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(map(payload_digest, found), pa.string())],
            ["page_id", "size", "digest"])


def write_archives(pages: DataFrame, path: str, work_dir: str, revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of records with equal payloads of at least ``revisit_bytes`` bytes, that with
    the smallest page_id is a response and the others revisit it. A null html is
    an empty payload; an empty table gives archives without records. A row without an id is always a response; of rows that
    repeat an id and a payload all but those of the smallest id are revisits.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    digests = stored(rows.select("page_id", "html").mapInArrow(_payloads, "page_id long, size long, digest string"),
                     f"{work_dir}/digests")
    first = (digests.where(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
             .where("original < last"))
    revisits = (digests.join(first, "digest").where("page_id > original").where(F.col("size") >= revisit_bytes)
                .select("page_id", "digest", "original").distinct())
    totals = digests.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    files = max(1, -(-(totals["bytes"] or 0) // ARCHIVE_BYTES))
    share = min(1.0, SAMPLE_ROWS / max(1, totals["rows"]))
    picked = rows.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) <= int((1 << 30) * share))
    samples = [r[0].encode("utf-8", "replace")
               for r in picked.select(F.substring("html", 1, 16_384)).collect() if r[0]]
    dictionary = make_dictionary(samples)
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        coder = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        opened = not dictionary
        for batch in in_slices(batches, 500):
            frames = [] if opened else [lead]
            opened = True
            for page, url, html, twins in zip(*(batch.column(i).to_pylist() for i in range(4))):
                payload = (html or "").encode("utf-8", "replace")
                digest = payload_digest(payload)
                original = next((t["original"] for t in twins or () if t["digest"] == digest), None)
                frames.append(coder.compress(write_record(page, url, payload, digest, original)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    twins = revisits.groupBy("page_id").agg(F.collect_list(F.struct("digest", "original")).alias("twins"))
    # Dealt out by the key of the join, so pages are shuffled once.
    dealt = rows.repartition(int(files), "page_id").join(twins, "page_id", "left")
    (dealt.select("page_id", "url", "html", "twins").mapInArrow(run, "frame binary")
     .select(F.col("frame").cast("string")).write.mode("errorifexists")
     .option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").text(path))


_FIELDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, checked; ``payload`` is null for revisits."""
    schema = _FIELDS + (", payload binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    target = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in read_archive(content.as_py()):
                    found = read_record(record)
                    if found is None:
                        continue
                    rows.append({name: found[name] for name in names})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, target)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, target)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, schema)
