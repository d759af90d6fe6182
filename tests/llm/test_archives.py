"""Legacy archives of both versions converted and read back."""

import hashlib

import pytest

from susceptra.llm import archives

FIRST = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
SECOND = b"2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HEAD = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"


def archive(version, payloads, head=HEAD):
    more = b" 200 - - 0 f " if version is SECOND else b" "
    out = b"filedesc://f 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(version), version)
    for p in payloads:
        out += b"http://a.example/a b 192.0.2.1 20200102030405 text/html%s%d\n%s%s\n" % (more, len(head + p), head, p)
    return out


def test_equal_payloads_are_kept_once_and_read_back(spark):
    large, binary, small = b"L" * 1000, bytes(range(256)) * 5, b"s" * 999
    held = {1: [large, small], 2: [binary, b""], 3: [large, large, small], 4: [b"\r\n\nWARC/1.0\r\n" * 99]}
    rows = [(k, bytearray(archive(FIRST if k % 2 else SECOND, v)), "x") for k, v in held.items()] + [(5, None, "x"), (6, bytearray(), "x")]
    got = archives.read_back(archives.convert(spark.createDataFrame(rows, "archive long, content binary, place string"))).collect()
    found = {(r.archive, r.place): r for r in got}
    assert len(got) == len(found) == sum(map(len, held.values()))
    for (k, i), r in found.items():
        assert (r.payload_bytes, r.payload_digest) == (len(held[k][i]), hashlib.sha1(held[k][i]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if (k, i) in {(1, 0), (3, 0)} else ("response", None))


def test_no_archives(spark):
    none = spark.createDataFrame([], "archive long, content binary")
    assert archives.read_back(archives.convert(none)).count() == 0


def test_headless_truncated_and_malformed_records():
    whole = archive(FIRST, [b"plain"], head=b"")
    [record] = archives.parse_arc(whole[:-3])
    assert record.truncated and record.payload == b"pla" and record.head == b""
    warc = archives.warc_record(record, archives.record_id(1, 0), None)
    assert b"WARC-Type: resource" in warc and b"WARC-Truncated" in warc and b"WARC-Date: 2020-01-02T03:04:05Z" in warc
    with pytest.raises(ValueError, match="record line"):
        list(archives.parse_arc(b"nonsense\n"))
