"""Web archives (WARC 1.1) compressed with Zstandard: one frame for each record, a shared dictionary in front.

A page's HTML is too short to compress well by itself, and one stream over all pages cannot be entered in the
middle. A dictionary trained on the pages of a file gives single records most of the gain. It stands in a
skippable frame at the start of the file, where a reader without need of it passes over it.

Pages with a payload already archived become revisit records that name the first one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder, read_files, write_file
from tillpoint.llm.words import map_batches
from tillpoint.session import shared_dir

SUFFIX = ".warc.zst"
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 2 << 20
FILE_BYTES = 16 << 20
CHUNK = 16 << 10
COMMON = 10_000
PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def _uri(page: str | int | None) -> str:
    return f"<urn:x-page:{'' if page is None else page}>"


def _page(uri: str) -> int | None:
    return int(uri[12:-1]) if len(uri) > 13 else None


def make_record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One archive record. ``first``: the page whose equal payload is archived, which makes this a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else _uri(page)[1:-1]
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_uri(page)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        head += [f"WARC-Refers-To: {_uri(first)}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8").split("\r\n")
    return first, {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in rest)}


def parse_record(record: bytes) -> dict:
    """The parts of one record; a ValueError says what breaks the format, a length or the digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not version.startswith("WARC/1.") or not gap or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, without {sorted(missing)}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"the length of record {fields['warc-record-id']} is wrong")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)[1]["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of record {fields['warc-record-id']} is not the one archived")
    return {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": _page(fields["warc-refers-to"]) if revisit else None,
            "payload": None if revisit else payload}


def encode_archive(records: list[bytes]) -> list[bytes]:
    """The parts of an archive file. Too few or too small records to train a dictionary on go without one."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size > TRAINING_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        press = zstandard.ZstdCompressor(level=3)
        return [press.compress(r) for r in records]
    press = zstandard.ZstdCompressor(level=3, dict_data=trained)
    packed = zstandard.ZstdCompressor(level=9).compress(trained.as_bytes())
    return [struct.pack("<II", DICTIONARY_MAGIC, len(packed)), packed, *(press.compress(r) for r in records)]


def decode_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive file, one for each frame. A file that ends within a frame is a ValueError."""
    view, at, trained = memoryview(content), 0, None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", view, 4)[0]
        stored = bytes(view[8:at])
        trained = zstandard.ZstdCompressionDict(
            zstandard.ZstdDecompressor().decompress(stored) if stored[:4] == zstandard.FRAME_HEADER else stored)
    expand = zstandard.ZstdDecompressor(dict_data=trained) if trained else zstandard.ZstdDecompressor()
    while at < len(view):
        frame, parts = expand.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + CHUNK]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page's ``html`` (null: empty) with its ``page_id`` and ``url``; returns the manifest of files.

    Every row gets a record. Of rows with equal payloads of at least ``least_bytes`` the one with the smallest id is archived
    whole (of several with that id, the one with the first URL), the others revisit it. So a page that occurs with two payloads
    keeps both. Rows without an id revisit pages that have one; if none has, each is archived whole. An empty table gives no
    files. ``date`` is the capture date of all records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": [write_file(folder, SUFFIX, encode_archive(records))], "records": [len(records)]})

        for batch in batches:
            for page, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                record = make_record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), first.as_py(), date)
                records.append(record)
                size += len(record)
                if size >= FILE_BYTES:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    shared_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("digest"))
    repeated = (known.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").checkpoint())
    # At most COMMON payloads are that frequent. Their pages are dealt by page, all others by payload.
    common = repeated.where(F.col("n") > known.count() / COMMON).select("digest", F.col("first").alias("common"))
    dealt = known.join(F.broadcast(common), "digest", "left").withColumn(
        "key", F.when(F.isnull("common") & F.isnotnull("digest"), F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.sha1(F.coalesce("url", F.lit("")))))))
    found = dealt.join(repeated.select(F.col("digest").alias("key"), "first"), "key", "left").withColumn("first", F.coalesce("common", "first"))
    copy = F.row_number().over(Window.partitionBy("key", "digest", "page_id").orderBy("url"))
    whole = (F.col("page_id") == F.col("first")) & (F.col("copy") == 1)
    records = found.withColumn("copy", copy).select("page_id", "url", "html", F.when(~F.coalesce(whole, F.lit(False)), F.col("first")).alias("first"))
    return map_batches(records, write, "file string, records long").checkpoint()


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the files in ``manifest``: page, URL, size and SHA-1 (base 32) of its full payload, record
    type, the page a revisit refers to, and on demand the payload of responses. Every record is validated."""
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    schema = pa.schema([("file", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
                       + [("payload", pa.binary())] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, wanted in zip(batch.column("file").to_pylist(), batch.column("content"), batch.column("records").to_pylist()):
                rows, total = [], 0
                for record in decode_archive(content.as_buffer()):
                    row = parse_record(record)
                    rows.append({"file": name} | {c: row[c] for c in columns})
                    total += 1
                    if with_payload and total % 500 == 0:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
                if total != wanted:
                    raise ValueError(f"{name} holds {total} records, not {wanted}")

    # The manifest has one short row for each file; files it does not name are left from lost attempts.
    files = read_files(spark, folder, SUFFIX).join(manifest, "file")
    fields = "file string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return map_batches(files, read, fields + ", payload binary" * with_payload).drop("file")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a folder of their own and read the archives back."""
    folder = new_folder(pages.sparkSession, "archives")
    return read_archives(pages.sparkSession, folder, write_archives(pages, folder))
