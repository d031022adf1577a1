"""Read and write web archives (WARC, ISO 28500), and derive metadata and plain-text records from responses.

Each DataFrame row holds one complete record as bytes. None of these operations trigger a shuffle.
"""

import base64
import codecs
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webevents.folders import generate_unique_name
from webevents.llm.batches import iter_text_chunks
from webevents.llm.markup import Page, parse_page

DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, block_digest string, "
    "source_block_digest string, source_payload_digest string, problem string, record binary"
)

END_OF_RECORD = b"\r\n\r\n"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII
)
HTML_TYPES = ("text/html", "application/xhtml+xml")
GZIP_MAGIC = b"\x1f\x8b"

# Number of leading bytes that browsers scan for a charset declaration.
CHARSET_SNIFF_BYTES = 1024

RECORDS_PER_BATCH = 100


@dataclass(frozen=True)
class Message:
    """A parsed WARC record or HTTP response. Both consist of a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        head, *body = HEADER_END_PATTERN.split(data, maxsplit=1)
        first_line, *lines = re.split(r"\r?\n(?![ \t])", head.decode(errors="replace"))
        fields = (re.sub(r"[\r\n]\s*", " ", line).partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line, headers, b"".join(body))

    def get(self, name: str) -> str | None:
        return next(
            (value for key, value in self.headers if key.lower() == name.lower()), None
        )

    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Convert each response to a ``metadata`` record and, if it contains text, a plain-text ``conversion`` record.

    Both reference the response in ``WARC-Refers-To`` and copy its URI, date and digests; the metadata record also
    references the conversion record. Its JSON block contains all source WARC and HTTP headers in order, plus the page's
    title, meta tags and links. Record ids are deterministic, so reruns and duplicate rows produce identical records.

    Returns the remaining input columns plus those in ``DERIVED_SCHEMA``. Other record types are dropped. ``problem``
    reports a digest mismatch, truncated block or decompression failure; such responses are still converted on a
    best-effort basis. A null, empty or non-WARC input yields one row whose only derived value is ``problem``. Missing
    ids and digests are computed; a missing URI or date stays null.
    """
    derived_schema = StructType.fromDDL(DERIVED_SCHEMA)
    passthrough_df = records.drop(record_column, *derived_schema.names)
    placeholder = generate_unique_name()
    passthrough_struct = struct(lit(0).alias(placeholder), passthrough_df["*"]).alias(
        "carried"
    )
    source_df = records.select(
        col(record_column).cast("binary").alias("source"), passthrough_struct
    )
    arrow_schema = to_arrow_schema(derived_schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = iter(range(len(batch)))
            for chunk in iter_text_chunks(batch["source"].fill_null(b"")):
                indexed_rows = [
                    (i, row)
                    for data, i in zip(chunk.to_pylist(), row_indices)
                    for row in _generate_derived_records(data)
                ]
                output = pa.RecordBatch.from_pylist(
                    [row for _, row in indexed_rows], arrow_schema
                )
                yield output.add_column(
                    0,
                    "carried",
                    batch["carried"].take(
                        pa.array([i for i, _ in indexed_rows], pa.int64())
                    ),
                )

    derived_df = source_df.mapInArrow(
        derive_batches, StructType([source_df.schema["carried"], *derived_schema])
    )
    return derived_df.select("carried.*", *derived_schema.names).drop(placeholder)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` as rows of ``file``, ``position`` (index) and ``record`` bytes.

    Each task loads one file at a time, which Spark limits to 2 GB on disk. Non-WARC data is also returned as rows, and
    a null record marks where a corrupt gzip file ends.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in batched(
                    enumerate(_split_file(content.as_py())), RECORDS_PER_BATCH
                ):
                    positions, data = zip(*chunk)
                    columns = [
                        [file_path] * len(chunk),
                        positions,
                        pa.array(data, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["file", "position", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, position long, record binary")


def write_warc(
    records: DataFrame,
    path: str,
    record_column: str = "record",
    compression: str = "gzip",
) -> None:
    """Write non-null records to a new directory, with one archive per partition."""
    non_null_df = records.select(col(record_column).alias("record")).where(
        isnotnull("record")
    )
    # Strip the trailing newline: the text writer copies bytes verbatim and appends its own.
    unterminated = substring("record", 1, F.length("record") - 1).cast("string")
    non_null_df.select(unterminated).write.text(path, compression=compression)


def build_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and appending the ``Content-Length`` of ``block``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + END_OF_RECORD
        + block
        + END_OF_RECORD
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _generate_derived_records(data: bytes) -> Iterator[dict]:
    source = Message.parse(data)
    if (
        not source.first_line.startswith("WARC/")
        or (length := source.declared_length()) is None
    ):
        yield {"problem": "not a WARC record"}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    block = source.body[:length]
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    payload = _decode_chunked(response)
    content = _decompress(payload, response.get("Content-Encoding"))
    provenance = {
        "refers_to": source.get("WARC-Record-ID")
        or _make_record_id("response", digest(data)),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": source.get("WARC-Block-Digest") or digest(block),
        "source_payload_digest": source.get("WARC-Payload-Digest") or digest(payload),
    }
    # Crawlers may compute the payload digest before or after decoding chunked transfer encoding, so accept either.
    bodies = payload, response.body
    problems = {
        "block is cut off": len(block) < length,
        "wrong block digest": _is_digest_mismatch(
            provenance["source_block_digest"], block
        ),
        "wrong payload digest": all(
            _is_digest_mismatch(provenance["source_payload_digest"], body)
            for body in bodies
        ),
        "payload cannot be unpacked": content is None,
    }
    provenance["problem"] = next(
        (problem for problem, found in problems.items() if found), None
    )

    page, text = _parse_content(content, response.get("Content-Type") or "")
    conversion = text is not None and _build_derived_record(
        "conversion", "text/plain; charset=utf-8", text.encode(), provenance
    )
    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.headers,
        "http_status": response.first_line,
        "http_headers": response.headers,
        "payload_length": len(payload),
        "problem": provenance["problem"],
        "html": page
        and {"title": page.title, "metas": page.metas, "links": page.links},
    }
    conversion_id = conversion["record_id"] if conversion else None
    metadata_json = json.dumps(metadata, ensure_ascii=False).encode()
    yield _build_derived_record(
        "metadata", "application/json", metadata_json, provenance, conversion_id
    )
    if conversion:
        yield conversion


def _build_derived_record(
    warc_type: str,
    content_type: str,
    block: bytes,
    provenance: dict,
    concurrent_to: str | None = None,
) -> dict:
    record_id = _make_record_id(
        warc_type, provenance["refers_to"], provenance["source_block_digest"]
    )
    block_digest = digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["warc_date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Source-Block-Digest": provenance["source_block_digest"],
        "Source-Payload-Digest": provenance["source_payload_digest"],
        "Content-Type": content_type,
    }
    record = build_record(headers, block)
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _make_record_id(*parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _is_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return True if a base32 or hex digest does not match ``data``. Returns False for unsupported algorithms."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(response: Message) -> bytes:
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not CHUNK_SIZE_PATTERN.match(response.body):
        return response.body
    chunks, position = [], 0
    while (size_match := CHUNK_SIZE_PATTERN.match(response.body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(response.body[size_match.end() : position])
    return b"".join(chunks)


def _decompress(
    payload: bytes, encoding: str | None, max_bytes: int = 128 << 20
) -> bytes | None:
    """Decompress the payload. Return None if it is unsupported, corrupt or over ``max_bytes`` (decompression bomb)."""
    if (encoding or "identity").lower() == "identity":
        return payload
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(payload, max_bytes)
        except zlib.error:
            continue
        return content if decompressor.eof else None
    return None


def _parse_content(
    content: bytes | None, content_type: str
) -> tuple[Page | None, str | None]:
    """Return the parsed page (HTML only) and the visible text (HTML or plain text), with None where not applicable."""
    media_type = content_type.partition(";")[0].strip().lower()
    if content is None or not (media_type in HTML_TYPES or media_type == "text/plain"):
        return None, None
    charset_match = CHARSET_PATTERN.search(content_type) or CHARSET_PATTERN.search(
        content[:CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    charset = (
        "utf-8-sig"
        if content.startswith(codecs.BOM_UTF8) or not charset_match
        else charset_match[1]
    )
    try:
        text = (
            content.decode(charset, errors="replace").encode(errors="replace").decode()
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    if media_type == "text/plain":
        return None, text
    page = parse_page(text)
    return page, "\n".join(line.text for line in page.lines)


def _split_file(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    try:
        yield from _split_stream(
            gzip.open(stream) if content.startswith(GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _split_stream(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by ``Content-Length``, resuming at the next record after malformed data."""
    lines = []
    while line := stream.readline():
        if line.startswith(b"WARC/") and lines:
            yield b"".join(lines)
            lines = []
        if lines or line.strip():
            lines.append(line)
        if lines and not line.strip() and lines[0].startswith(b"WARC/"):
            head, lines = b"".join(lines), []
            length = Message.parse(head).declared_length() or 0
            block = _read_at_most(stream, length)
            yield head + block + (END_OF_RECORD if len(block) == length else b"")
    if lines:
        yield b"".join(lines)


def _read_at_most(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that an invalid length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
