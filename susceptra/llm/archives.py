"""Legacy ARC archives converted to WARC, equal payloads kept once.

An ARC archive starts with a version block that names the fields of its record
lines; each record line declares how many bytes follow.  Every record becomes a
WARC record with a synthesised identifier, an ISO timestamp, a type and a SHA-1
payload digest.  Of records with equal payloads of LEAST_SHARED bytes or more, the
one of the last archive stays a response and the others become revisits of it.

Archives are rows of a number and their bytes, as Spark's binaryFile source reads
them.  Null and empty archives hold no records, a record cut short by the end of
its archive keeps what is there and is marked as truncated, and a record line that
does not fit its version is an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.store import stored
from susceptra.session import new_output_dir

LEAST_SHARED = 1000
FILE_BYTES = 32 << 20
#: Most revisits that are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One capture: the fields of its record line by name, HTTP head if any, payload, and whether it was cut short."""

    fields: dict[str, str]
    head: bytes
    payload: bytes
    truncated: bool


def parse_arc(data: bytes) -> Iterator[Record]:
    """The captures of an ARC archive; a further version block changes the fields from there on."""
    names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    at = 0
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):  # records are set apart by line ends
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        version = line.startswith("filedesc:")
        values = line.rsplit(" ", 4 if version else len(names) - 1)
        if not values[-1].isdigit() or len(values) != (5 if version else len(names)):
            raise ValueError(f"not a record line of this version: {line[:200]!r}")
        start, size = end + 1 if end >= 0 else len(data), int(values[-1])
        body = data[start : start + size]
        at = start + size
        if version:
            names = body.decode("utf-8", "replace").splitlines()[1].split(" ")
            continue
        cut = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
        split = cut.end() if cut else 0
        yield Record(dict(zip(names, values)), body[:split], body[split:], len(body) < size)


def iso_date(stamp: str) -> str:
    """A timestamp of up to 14 digits, missing parts filled with their first value."""
    s = stamp + "19700101000000"[len(stamp) :]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def record_id(archive: int, place: int) -> str:
    return f"<urn:arc:{archive}:{place}>"


def warc_record(record: Record, own: str, refers: str | None) -> bytes:
    """The capture as a WARC record; a revisit keeps the HTTP head but not the payload."""
    digest = base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
    block = record.head if refers else record.head + record.payload
    kind = "revisit" if refers else "response" if record.head else "resource"
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", f"WARC-Date: {iso_date(record.fields['Archive-date'])}",
        f"WARC-Target-URI: {record.fields['URL']}", f"WARC-IP-Address: {record.fields['IP-address']}", f"WARC-Payload-Digest: sha1:{digest}",
        f"Payload-Length: {len(record.payload)}", f"Content-Type: {'application/http; msgtype=response' if record.head else record.fields['Content-type']}",
        f"Content-Length: {len(block)}",
    ]
    if refers:
        lines += [f"WARC-Refers-To: {refers}", f"WARC-Profile: {REVISIT_PROFILE}"]
    if record.truncated:
        lines.append("WARC-Truncated: unspecified")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip()] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def payload_digests(archives: DataFrame) -> DataFrame:
    """(archive, place, digest) of the captures whose payload is large enough to be kept once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (archive, place, hashlib.sha1(record.payload).digest())
                for archive, data in zip(batch.column("archive").to_pylist(), batch.column("content"))
                for place, record in enumerate(parse_arc(data.as_py() or b""))
                if len(record.payload) >= LEAST_SHARED
            ]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["archive", "place", "digest"])

    return archives.select("archive", "content").mapInArrow(run, "archive long, place long, digest binary")


def revisits(digests: DataFrame) -> DataFrame:
    """(archive, revisits): per archive which of its captures repeat another, as place and the other's archive and place."""
    last = digests.groupBy("digest").agg(F.max(F.struct("archive", "place")).alias("last"), F.count("*").alias("n")).where("n > 1")
    found = digests.join(last, "digest").where("struct(archive, place) <> last")
    return found.groupBy("archive").agg(F.collect_list(F.struct("place", F.col("last.archive").alias("to_archive"), F.col("last.place").alias("to_place"))).alias("revisits"))


def convert(archives: DataFrame) -> DataFrame:
    """Write the archives as compressed WARC files into the shared folder; returns (path, records) of each file.

    Files of failed or repeated tasks may remain there but are never listed.
    """
    again = stored(revisits(payload_digests(archives)), "revisits")
    marked = archives.select("archive", "content").join(F.broadcast(again) if again.count() <= MOST_BROADCAST else again, "archive", "left")
    folder = new_output_dir(archives.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, size, name, count, files = None, 0, "", 0, []
        for batch in batches:
            for archive, data, other in zip(batch.column("archive").to_pylist(), batch.column("content"), batch.column("revisits")):
                refers = {r["place"]: record_id(r["to_archive"], r["to_place"]) for r in other.as_py() or ()}
                for place, record in enumerate(parse_arc(data.as_py() or b"")):
                    if out is None:
                        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)
                    packed = member.compress(warc_record(record, record_id(archive, place), refers.get(place))) + member.flush()
                    out.write(packed)
                    size, count = size + len(packed), count + 1
                    if size >= FILE_BYTES:
                        out.close()
                        files.append((f"{folder}/{name}", count))
                        out = None
        if out is not None:
            out.close()
            files.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in files], pa.string()), pa.array([n for _, n in files], pa.int64())], names=["path", "records"])

    return stored(marked.mapInArrow(write, "path string, records long"), "warc-files")


def read_back(files: DataFrame) -> DataFrame:
    """Per record of the listed WARC files: archive, place, payload size and digest (hexadecimal), type, and what it revisits.

    The digest of a payload that is in the file is computed from it anew.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for fields, block in read_warc(stream):
                        own = re.findall(r"-?\d+", fields["WARC-Record-ID"])
                        other = re.findall(r"-?\d+", fields.get("WARC-Refers-To", "")) or [None, None]
                        size, digest = int(fields["Payload-Length"]), base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                        if fields["WARC-Type"] != "revisit":
                            payload = memoryview(block)[len(block) - size :]
                            digest = hashlib.sha1(payload).hexdigest()
                        rows.append((int(own[0]), int(own[1]), size, digest, fields["WARC-Type"], other[0] and int(other[0])))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["archive", "place", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "archive long, place long, payload_bytes long, payload_digest string, record_type string, refers_to long")
