"""Web archives with an index: write once, then read any selection back by byte ranges.

Writing yields one index row per record: file, offset, length, URL and digest. Reading takes
index rows, sorts them by file and offset, joins neighbouring ranges into one read each, and
parses the records. Every record is a gzip member of its own, so any range can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import store
from sensorflow.workspace import new_run_dir

_INDEX = "file string, offset long, length long, url string, digest string, id long"
_RECORDS = "id long, url string, record_type string, digest string, refers_to long, payload_bytes long, payload binary"
_SPACE = uuid.UUID("7b3c1f52-9a64-4c0e-8f6e-2f4f5f0a9d11").int >> 64 << 64


def _urn(id_: int | None) -> str:
    """A record's id, from which the page's can be read again; NULL ids have the zero UUID."""
    return f"<urn:uuid:{uuid.UUID(int=_SPACE | id_ % 2**64 if id_ is not None else 0)}>"


def _page(urn: str | None) -> int | None:
    value = uuid.UUID(urn.strip("<>")).int if urn else 0
    return (value % 2**64 + 2**63) % 2**64 - 2**63 if value else None


def record(id_: int | None, url: str | None, digest: str, refers_to: int | None, revisit: bool, payload: bytes) -> bytes:
    """One gzip-compressed WARC/1.1 record; a revisit has no payload of its own."""
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(id_)}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_urn(refers_to)}"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    raw = "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(raw) + pack.flush()


def parse(member: bytes) -> tuple:
    """(id, url, record_type, digest, refers_to, payload_bytes, payload) of one compressed record."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha256:")).hex()
    if not revisit and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, _page(fields.get("WARC-Refers-To")), int(fields["X-Payload-Length"]), None if revisit else body


def _open(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else f"/{folder}")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    kind = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, kind[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least: int = 100) -> DataFrame:
    """Write every row as a record under ``folder``; return the stored index.

    Of equal payloads of at least ``least`` bytes the row with the smallest id is a response (all
    of them, where rows repeat it) and the others are revisits of it. NULL payloads are empty.
    Rows without an id are revisits where another row has one. Each task writes a new file, so
    the file of a task that was lost is never indexed.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    hashed = rows.withColumn("digest", F.sha2("payload", 256))
    large = hashed.where(F.octet_length("payload") >= least)
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    ready = hashed.join(first.select("digest", "first"), "digest", "left").select("id", "url", "payload", "digest", "first")

    def write(batches):
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        file, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with system.open_output_stream(file, compression=None) as out:
            batch = first_batch
            while batch is not None:
                index = []
                for id_, url, body, digest, first_id in zip(*batch.columns, strict=True):
                    id_, url, digest, first_id = id_.as_py(), url.as_py(), digest.as_py(), first_id.as_py()
                    made = record(id_, url, digest, first_id, first_id is not None and first_id != id_, body.as_py())
                    out.write(made)
                    index.append((file, at, len(made), url, digest, id_))
                    at += len(made)
                yield _table(index, _INDEX)
                batch = next(batches, None)

    return store(ready.mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, gap: int = 65_536, most: int = 8_000_000) -> DataFrame:
    """The records of the given index rows: id, url, record_type, digest, refers_to, payload_bytes, payload.

    Ranges of a file that lie within ``gap`` bytes are read at once, up to ``most`` bytes.
    """

    def read(batches):
        system, _ = _open(folder)
        name, source = None, None
        for batch in batches:
            rows, i, out, size = list(zip(*(c.to_pylist() for c in batch.columns), strict=True)), 0, [], 0
            while i < len(rows):
                file, start, length = rows[i]
                j, end = i + 1, start + length
                while j < len(rows) and rows[j][0] == file and rows[j][1] <= end + gap and rows[j][1] + rows[j][2] - start <= most:
                    end = max(end, rows[j][1] + rows[j][2])
                    j += 1
                if file != name:
                    name, source = file, system.open_input_file(file)
                block = source.read_at(end - start, start)
                for _, offset, n in rows[i:j]:
                    out.append(parse(block[offset - start : offset - start + n]))
                    size += len(out[-1][-1] or b"")
                    if size > most:
                        yield _table(out, _RECORDS)
                        out, size = [], 0
                i = j
            yield _table(out, _RECORDS)

    width = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = index.select("file", "offset", "length").repartitionByRange(width, "file", "offset").sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, _RECORDS)


def archived(pages: DataFrame, **columns: str) -> DataFrame:
    """Write the pages as archives in the shared folder and read all records back."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder, **columns), folder)
