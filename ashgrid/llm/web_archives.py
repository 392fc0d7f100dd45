"""Convert legacy ARC web archives to WARC files and read these back.

An ARC file starts with a version block that says which fields its header lines
have; every record is one such line, content of the declared length and a line
break.  WARC needs more than ARC holds: identifiers, ISO dates, record types and
digests are synthesised here, and payloads seen before become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.llm.arrays import open_folder
from ashgrid.llm.corpus import stored
from ashgrid.session import new_output_dir

#: Fields of a header line by version of the ARC format; the declared length is always the last.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


@dataclass
class Capture:
    """One archived response: where and when it was fetched, its HTTP header and its payload."""

    url: str
    ip: str
    date: str
    content_type: str
    head: bytes
    payload: bytes

    @property
    def digest(self) -> str:
        """Base32 SHA-1 of the payload."""
        return base64.b32encode(hashlib.sha1(self.payload).digest()).decode()

    @property
    def record_id(self) -> str:
        """A WARC identifier that depends on the capture alone, so a repeated task gives the same one."""
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{self.date} {self.url} {self.digest} {self.head!r}").urn

    def header(self, name: str) -> str | None:
        """A field of the HTTP header."""
        wanted = name.lower().encode() + b":"
        for line in self.head.split(b"\r\n")[1:]:
            if line.lower().startswith(wanted):
                return line[len(wanted):].strip().decode("latin-1")
        return None


def read_arc(archive: bytes) -> Iterator[Capture]:
    """Captures of an ARC file of version 1 or 2, in order; an empty file has none.

    Addresses may hold blanks: the fields behind them are counted from the right.
    A header line without the fields of its version, or content shorter than
    declared, raises ValueError.
    """
    if not archive:
        return
    source = io.BytesIO(archive)
    first = source.readline().rstrip(b"\r\n")
    if not first.startswith(b"filedesc:"):
        raise ValueError("an ARC file starts with a filedesc record")
    version = source.read(int(first.rsplit(b" ", 1)[1])).split(b" ", 1)[0]
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version!r}")
    fields = ARC_FIELDS[version]
    while line := source.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"a header line of version {version.decode()} has {len(fields)} fields: {line[:200]!r}")
        named = {k: v.decode("utf-8", "replace") for k, v in zip(fields, values)}
        content = source.read(int(named["length"]))
        if len(content) < int(named["length"]):
            raise ValueError(f"content of {named['url'][:200]} ends early")
        head, _, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
        yield Capture(named["url"], named["ip"], named["date"], named["content_type"], head, payload)


def warc_record(capture: Capture, refers_to: str | None) -> bytes:
    """A WARC 1.0 record; with ``refers_to`` (a record id) a revisit that leaves the payload out."""
    d = capture.date.ljust(14, "0")
    kind = "revisit" if refers_to else "response" if capture.head else "resource"
    http = capture.head + b"\r\n\r\n" if capture.head else b""
    block = http if refers_to else http + capture.payload
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<{capture.record_id}>"), ("WARC-Target-URI", capture.url),
        ("WARC-Date", f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"), ("WARC-IP-Address", capture.ip),
        ("WARC-Payload-Digest", f"sha1:{capture.digest}"), ("X-Payload-Length", str(len(capture.payload))),
        ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response" if capture.head else capture.content_type),
    ]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]
    fields.append(("Content-Length", str(len(block))))
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_warc(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record of an uncompressed stream."""
    while line := source.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[Capture]:
    for batch in batches:
        for content in batch.column(0):
            if content.is_valid:
                yield from read_arc(content.as_buffer().to_pybytes())


def convert(archives: DataFrame, id_header: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write all captures of ARC archives (column ``content``) as WARC files and name the files.

    Of captures with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest number in the HTTP header ``id_header`` (then the
    smallest record id) stays a response, and the others revisit it; captures
    without that header come last.  Null contents and empty archives give nothing,
    and captures repeated in every respect are written as often as they occur.
    Returns ``path``, one row per file of a task that succeeded.
    """
    folder = new_output_dir(archives.sparkSession, "warc")
    archives = archives.select("content")

    def describe(batches):
        for c in _captures(batches):
            number = c.header(id_header)
            yield pa.RecordBatch.from_pylist([{"record_id": c.record_id, "number": int(number) if number else None,
                                               "digest": c.digest, "size": len(c.payload)}], _DESCRIBED)

    def unpack(batches):
        for c in _captures(batches):
            yield pa.RecordBatch.from_pylist([{"record_id": c.record_id, **c.__dict__}], _UNPACKED)

    def write(batches):
        name = f"{uuid.uuid4().hex}.warc.gz"
        files, root = open_folder(folder)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    refers_to = row.pop("refers_to")
                    row.pop("record_id")
                    out.write(gzip.compress(warc_record(Capture(**row), refers_to), 1, mtime=0))
        yield pa.RecordBatch.from_pydict({"path": [name]})

    known = stored(archives.mapInArrow(_batched(describe), "record_id string, number long, digest string, size long"), "warc-captures")
    first = known.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.min(F.struct(F.col("number").isNull().alias("none"), "number", "record_id")).alias("first"))
    revisits = (known.where(F.col("size") >= least_revisit_bytes).join(first, "digest").where("record_id != first.record_id")
                .select("record_id", F.col("first.record_id").alias("refers_to")).distinct())
    captures = archives.mapInArrow(_batched(unpack), ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string'}" for f in _UNPACKED))
    written = stored(captures.join(revisits, "record_id", "left").mapInArrow(write, "path string"), "warc-files")
    return written.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"))


_DESCRIBED = pa.schema([("record_id", pa.string()), ("number", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
_UNPACKED = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
                       ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])
_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                   ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("number", pa.int64())])


def _batched(rows_of, rows: int = 256, size: int = 8_000_000):
    """Join the single-row batches of a generator into batches of bounded rows and bytes."""

    def joined(batches):
        held, held_size = [], 0
        for batch in rows_of(batches):
            held.append(batch)
            held_size += batch.nbytes
            if len(held) >= rows or held_size >= size:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, held_size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def read_records(files: DataFrame, id_header: str) -> DataFrame:
    """Records of the WARC files named in column ``path``, one row each, with payload digests checked.

    ``number`` is the value of the HTTP header ``id_header``; ``payload_bytes`` and
    ``payload_digest`` describe the full payload, also where a revisit leaves it out.
    """

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                folder, _, name = path.rpartition("/")
                store, root = open_folder(folder)
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for fields, block in read_warc(io.BufferedReader(source, 1 << 20)):
                        http = block.startswith(b"HTTP/")
                        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                        c = Capture(fields["warc-target-uri"], "", "", "", head, payload)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] != "revisit" and c.digest != digest:
                            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                        number = c.header(id_header)
                        yield pa.RecordBatch.from_pylist([{
                            "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
                            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                            "url": fields["warc-target-uri"], "date": fields["warc-date"], "payload_digest": digest,
                            "payload_bytes": int(fields["x-payload-length"]), "number": int(number) if number else None}], _READ)

    # A task per file: names are so small that they would all be read by one.
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(
        _batched(read), ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in _READ))


def converted_records(archives: DataFrame, id_header: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Convert ARC archives, read the WARC files back and resolve revisits to the ``number`` they refer to."""
    records = stored(read_records(convert(archives, id_header, least_revisit_bytes), id_header), "warc-records")
    targets = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("refers_to_number"))
    return records.join(targets.dropDuplicates(["refers_to"]), "refers_to", "left")
