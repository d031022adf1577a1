"""Tests for derived WARC records and archive I/O. All records, including the corrupt ones, are synthetic."""

import gzip
import json
from collections import defaultdict

from tests.llm.support import assert_extra_columns_preserved, documents
from webevents.llm.warc import (
    Message,
    build_record,
    derive_records,
    digest,
    read_warc,
    write_warc,
)

RECORD_SCHEMA = "n long, record binary"
PAGE = "<title>Café</title><meta name=a content=b><p>One&amp;<a href='/x'>two</a><script>no</script><p>Thrée"


def response(
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    **warc_headers: str | None,
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    defaults = {
        "Type": "response",
        "Record_ID": "<urn:test:1>",
        "Date": "2025-01-01T00:00:00Z",
    }
    defaults |= {
        "Target_URI": "http://a.test/",
        "Block_Digest": digest(block),
        "Payload_Digest": digest(body),
    }
    warc_headers = defaults | warc_headers
    return build_record(
        {
            f"WARC-{name.replace('_', '-')}": value
            for name, value in warc_headers.items()
        },
        block,
    )


def get_record_block(record: bytes) -> bytes:
    message = Message.parse(record)
    assert message.body[message.declared_length() :] == b"\r\n\r\n"
    return message.body[:-4]


def test_derived_records_reference_source_and_preserve_headers(spark):
    http_headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c"
    source = response(PAGE.encode(), http_headers, IP_Address="::1")
    rows = derive_records(documents(spark, [(1, source)] * 2, RECORD_SCHEMA)).collect()
    assert rows[:2] == rows[2:]
    assert_extra_columns_preserved(rows)
    metadata, conversion = rows[:2]
    for row, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        headers = dict(Message.parse(row.record).headers)
        assert (headers["WARC-Type"], headers["WARC-Refers-To"], row.problem) == (
            warc_type,
            "<urn:test:1>",
            None,
        )
        assert (headers["WARC-Date"], headers["WARC-Target-URI"]) == (
            "2025-01-01T00:00:00Z",
            "http://a.test/",
        )
        assert (
            headers["WARC-Block-Digest"]
            == row.block_digest
            == digest(get_record_block(row.record))
        )
        assert (
            headers["Source-Payload-Digest"]
            == row.source_payload_digest
            == digest(PAGE.encode())
        )
    assert (
        Message.parse(metadata.record).get("WARC-Concurrent-To")
        == conversion.record_id
        != metadata.record_id
    )
    assert get_record_block(conversion.record).decode() == "One&two\nThrée"
    parsed_metadata = json.loads(get_record_block(metadata.record))
    assert (
        list(map(tuple, parsed_metadata["warc_headers"]))
        == Message.parse(source).headers
    )
    assert parsed_metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert parsed_metadata["html"] == {
        "title": "Café",
        "metas": [{"name": "a", "content": "b"}],
        "links": ["/x"],
    }


def test_handles_malformed_and_edge_case_records(spark):
    text_header = "Content-Type: text/plain"
    compressed = gzip.compress(b"packed")
    chunked_body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (None, "not a WARC record", None),
        (b"", "not a WARC record", None),
        (
            response(
                b"", Record_ID=None, Date=None, Block_Digest=None, Payload_Digest=None
            ),
            None,
            "",
        ),
        (response(b"caf\xe9", f"{text_header}; charset=ISO-8859-1"), None, "café"),
        (response(b"caf\xe9", f"{text_header}; charset=hex"), None, "caf�"),
        (
            response(
                chunked_body,
                f"{text_header}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
            ),
            None,
            "packed",
        ),
        (
            response(b"broken", f"{text_header}\r\nContent-Encoding: gzip"),
            "payload cannot be unpacked",
            None,
        ),
        (response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            response(b"text", text_header, Block_Digest=digest(b"")),
            "wrong block digest",
            "text",
        ),
        (
            response(b"text", text_header, Payload_Digest=digest(b"")),
            "wrong payload digest",
            "text",
        ),
        (response(b"cut off", text_header)[:-8], "block is cut off", "cut"),
        (response(b"long " * 10**6, text_header + " " * 10**6), None, "long " * 10**6),
    ]
    records = [
        *enumerate(case[0] for case in cases),
        (-1, response(b"", Type="request")),
    ]
    results = defaultdict(dict)
    for row in derive_records(documents(spark, records, RECORD_SCHEMA)).collect():
        results[row.n] |= {
            "problem": row.problem,
            row.warc_type: row.record and get_record_block(row.record).decode(),
        }
    assert [
        (results[n]["problem"], results[n].get("conversion")) for n in sorted(results)
    ] == [case[1:] for case in cases]
    assert derive_records(documents(spark, [], RECORD_SCHEMA)).count() == 0


def test_write_read_round_trip(spark, tmp_path):
    records = [
        response(bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" + b"%d" % n)
        for n in range(250)
    ]
    for compression in ("gzip", "none"):
        path = str(tmp_path / compression)
        write_warc(
            documents(spark, enumerate([None, *records]), RECORD_SCHEMA),
            path,
            compression=compression,
        )
        assert sorted(row.record for row in read_warc(spark, path).collect()) == sorted(
            records
        )


def test_reader_recovers_after_corrupt_data(spark, tmp_path):
    record = response(b"text")
    (tmp_path / "damaged.warc.gz").write_bytes(
        gzip.compress(b"junk\n" + record) + gzip.compress(record)[:30]
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        b"junk\n",
        record,
        None,
    ]
