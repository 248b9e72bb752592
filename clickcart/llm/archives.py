"""Web archives in WARC format, compressed with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary. After it comes
one Zstandard frame for each record, so a record can be read without the others. The
reader takes the dictionary from that first frame, decodes frame by frame, and checks
each record's headers, block length and payload digest.

Pages with equal payloads are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that name it.

Defined results: a null page is an empty payload; empty payloads are equal to each
other; a revisit has no block of its own and states the length of its payload in a
header; an archive with a damaged or incomplete record raises ``ArchiveError``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.files import new_file, open_file
from clickcart.session import materialize, new_output_dir, ship_package

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds an archive's dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 16_384
ARCHIVE_BYTES = 64 << 20
LEVEL = 3
# Given to the decoder at once. It copies what follows a frame, so this is little more than a usual record.
_READ = 1 << 14
_BUFFER = 1 << 20
_END = b"\r\n\r\n"


class ArchiveError(ValueError):
    """An archive that doesn't follow the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record: version, headers, block and two line ends."""
    block = b"" if refers_to is not None else payload
    uri = " ".join((url or "").split())  # a header is one line
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Target-URI: {uri}",
               "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
               f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(headers).encode() + _END + block + _END


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record, both checked."""
    head, found, rest = data.partition(_END)
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ArchiveError("a record lacks its version line or the end of its headers")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"missing headers: {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + len(_END) or not rest.endswith(_END):
        raise ArchiveError(f"{headers['warc-record-id']}: the block isn't {length} bytes long")
    block = rest[:-len(_END)]
    if headers["warc-type"] == "response":
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if stated and stated != payload_digest(block):
            raise ArchiveError(f"{headers['warc-record-id']}: the payload doesn't match its digest")
    return headers, block


class ArchiveWriter:
    """Writes one archive: the dictionary frame first, then a frame for each record."""

    def __init__(self, stream, dictionary: bytes):
        self.stream, self.bytes = stream, 0
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=True)
        self._write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of an archive, one frame at a time."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<II", head)[0] != DICTIONARY_FRAME:
        raise ArchiveError("the archive doesn't start with a dictionary frame")
    size = struct.unpack("<II", head)[1]
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ArchiveError("the dictionary frame is incomplete")
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    data = b""
    while data := data or stream.read(_READ):
        frame, parts = decompressor.decompressobj(), []
        while True:
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame can't be decoded: {error}") from error
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := stream.read(_READ)):
                raise ArchiveError("the last frame is incomplete")
        yield decode_record(b"".join(parts))


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary for ``samples``; empty if they are too few or too small."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def sample_records(pages: DataFrame, size: int = SAMPLE_PAGES) -> list[bytes]:
    """The beginnings of ``size`` pages, chosen by the hash of their ids: enough to train a dictionary.

    The hashes alone decide which pages are read, so no task gathers more than the sample.
    """
    order = F.xxhash64("page_id")
    last = pages.select(order.alias("hash")).orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    chosen = pages.where(order <= F.lit(last)).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html"))
    return [encode_record(r.page_id, r.url, (r.html or "").encode()[:SAMPLE_BYTES], None)
            for r in chosen.orderBy(order).limit(size).collect()]


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives in ``folder``; returns ``path`` and ``records`` of each.

    Equal payloads are found by digest and length, and linked to the smallest ``page_id``.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", F.sha1(payload).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keyed.join(first, "digest").where("page_id > first").select("page_id", "first").distinct()
    linked = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = stream = None
        path, records = "", 0

        def closed():
            stream.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])

        for batch in batches:
            for page_id, url, data, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "first"))):
                if writer is None:
                    stream, path = new_file(folder, ".warc.zst")
                    writer, records = ArchiveWriter(stream, dictionary), 0
                writer.add(encode_record(page_id.as_py(), url.as_py(), data.as_py(), refers_to.as_py()))
                records += 1
                if writer.bytes >= archive_bytes:
                    yield closed()
                    writer = None
        if writer is not None:
            yield closed()

    return linked.select("page_id", "url", "payload", "first").mapInArrow(write, "path string, records long")


_PAGE = "<urn:page:"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed in ``path`` and ``records``.

    Raises ``ArchiveError`` if an archive is damaged or has another number of records.
    """
    ship_package(archives.sparkSession)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def page(text: str | None) -> int | None:
        return int(text.removeprefix(_PAGE).removesuffix(">")) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, records in zip(batch.column("path").to_pylist(), batch.column("records").to_pylist()):
                rows = []
                with io.BufferedReader(open_file(path), _BUFFER) as stream:
                    for headers, _ in read_archive(stream):
                        rows.append((page(headers["warc-record-id"]), int(headers["x-payload-length"]),
                                     headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"],
                                     page(headers.get("warc-refers-to")), headers.get("warc-target-uri")))
                if len(rows) != records:
                    raise ArchiveError(f"{path} has {len(rows)} records, not {records}")
                columns = list(zip(*rows)) or [[]] * len(names)
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    spread = archives.repartition(max(1, min(archives.count(), 10_000)), "path")
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, url string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the work folder and read them back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = materialize(write_archives(pages, new_output_dir(spark, "archives"), train_dictionary(sample_records(pages))))
    return read_archives(archives)
