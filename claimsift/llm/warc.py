"""Write and read web archives (WARC) compressed with Zstandard, one frame for each record.

An archive starts with a skippable frame that holds the compression dictionary; every
record is a frame of its own, so a reader can start at any of them.  Spark's own writer
commits the files, hence a failed or repeated task leaves nothing behind and any file
system will do.  It ends each record with an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
RECORD_END = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")  # an empty skippable frame
DICTIONARY_BYTES = 64 << 10
SAMPLES, SAMPLE_BYTES = 400, 16 << 10  # payloads, and bytes of each, that a dictionary is trained on
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
PART_BYTES = 8 << 20

RECORDS = ("file string, frame long, record_id string, record_type string, date string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, error string")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for payloads like the samples; too few samples serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\0" + b"".join(samples)[:DICTIONARY_BYTES]


def _one_line(value: str) -> str:
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def _record(kind: str, record_id: str, date: str, uri: str | None, refers_to: str | None, payload: bytes, digest: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if uri is not None:
        head.append(("WARC-Target-URI", _one_line(uri)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, id_column: str = "page_id", url: str = "url", payload: str = "html",
                   revisit_bytes: int = 1000, date: str | None = None) -> None:
    """Write a record for every page into archives under the new folder ``path``.

    The payload is the text in UTF-8; null gives an empty one.  Of equal payloads of at least
    ``revisit_bytes`` bytes only the page with the largest id keeps a response record; the others
    become revisits that refer to it.  A page without id has the record id ``urn:page:null``; as such
    an id names no single record, it is a response always.  Pages with equal ids are told apart by nothing, so
    all of them that have the largest id are responses.  An empty table gives archives without records.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    samples = [bytes(r[0])[:SAMPLE_BYTES] for r in rows.where(F.length("payload") > 0).select("payload").limit(SAMPLES).toLocalIterator()]
    dictionary = train_dictionary(samples)
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where((F.length("payload") >= revisit_bytes) & F.col("id").isNotNull()).groupBy("digest")
             .agg(F.max("id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    rows = rows.join(first, "digest", "left").withColumn("first", F.when(F.col("id") != F.col("first"), F.col("first")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for i in range(batch.num_rows):
                page, uri, body, digest, refers = (batch.column(c)[i].as_py() for c in ("id", "url", "payload", "digest", "first"))
                name = "null" if page is None else str(page)
                record = _record("response" if refers is None else "revisit", f"urn:page:{name}", date, uri,
                                 None if refers is None else f"urn:page:{refers}", body, digest)
                frames.append(packer.compress(record))
                if sum(map(len, frames[-64:])) > PART_BYTES or len(frames) >= 1000:
                    yield _as_text(frames)
                    frames = []
        yield _as_text(frames)

    (rows.select("id", "url", "payload", "digest", "first").mapInArrow(encode, "frame string")
     .write.option("lineSep", RECORD_END).text(path))


def _as_text(frames: list[bytes]) -> pa.RecordBatch:
    """Bytes in a string column, as Spark's text writer takes them; it writes them unchanged."""
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary()).cast(pa.string(), safe=False)], ["frame"])


def frame_ends(data: memoryview, at: int) -> tuple[int, int]:
    """The magic number and the end of the frame that starts at ``at``."""
    magic, size = struct.unpack_from("<II", data, at)
    if magic in SKIPPABLE:
        end = at + 8 + size
    elif magic == FRAME_MAGIC:
        end = at + zstandard.frame_header_size(data[at:at + 18])
        last = False
        while not last:
            head = int.from_bytes(data[end:end + 3], "little")
            last = bool(head & 1)
            end += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
            if end > len(data):
                break
        end += 4 if data[at + 4] >> 2 & 1 else 0
    else:
        raise ValueError(f"no frame starts at byte {at}")
    if end > len(data):
        raise ValueError(f"the frame at byte {at} is cut off")
    return magic, end


def parse_record(record: bytes) -> dict:
    """The record's fields; ``ValueError`` if headers or lengths are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not found or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    if missing := [k for k in REQUIRED if k not in fields]:
        raise ValueError(f"missing header {missing[0]}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"content length {length} does not fit the record")
    http, split, payload = rest[:-4].partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http") or not split:
        http, payload = b"", rest[:-4]
    sizes = [int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    digest, revisit = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields["warc-type"] == "revisit"
    size = sizes[0] if sizes else len(payload)
    if not revisit:
        own = hashlib.sha1(payload).hexdigest()
        if size != len(payload) or len(digest) == 40 and digest != own:
            raise ValueError("the payload does not fit its length or digest")
        digest = own
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "date": fields["warc-date"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest or None, "payload_bytes": size, "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, with file and byte position.

    A revisit has no payload of its own; its length and digest are those of the payload it refers to.
    A record whose frame, headers, length or digest is wrong has ``error`` set and its other fields
    null; what follows a damaged frame header in a file cannot be found any more and counts as one error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data, at, rows, size = memoryview(content.as_buffer()), 0, [], 0
                unpacker = zstandard.ZstdDecompressor()
                while at < len(data):
                    row, start = {"file": name.as_py(), "frame": at}, at
                    try:
                        magic, at = frame_ends(data, at)
                        if magic == DICTIONARY_MAGIC and not start:
                            own = bytes(data[8:at])
                            if own[:4] == struct.pack("<I", FRAME_MAGIC):
                                own = unpacker.decompressobj().decompress(own)
                            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own))
                        if magic != FRAME_MAGIC:
                            continue
                        record = unpacker.decompressobj().decompress(data[start:at])
                        row |= parse_record(record)
                        size += len(record)
                    except (ValueError, struct.error, zstandard.ZstdError) as problem:
                        row["error"] = str(problem)
                        at = len(data) if at == start else at
                    rows.append(row)
                    if size > PART_BYTES or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(decode, RECORDS)


_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (x.split() for x in RECORDS.split(","))])
