"""Web pages in WARC archives that can be read record by record.

Archives come from crawlers as one gzip stream over the whole file, in which no
record can be reached without inflating all before it. The normaliser inflates
such a stream once, writes every record as a gzip member of its own, and puts
an index of offsets beside the archive. Readers then seek to any record.

Archives are files in a folder that driver and executors share. A file has a
new name each time it is written, and only names that a finished task returned
are read, so repeated tasks do no harm.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.sources.checkpoints import materialize

GZIP = 31
CHUNK = 1 << 20
ARCHIVE_BYTES = 1_000_000_000
#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
INDEX = "archive string, offset bigint, length bigint"
RECORDS = "id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds the response's header but not its payload."""
    name = lambda n: "<urn:page:" + ("" if n is None else str(n)) + ">"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page), "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:  # white space and control characters would break the header
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Cut a stream of inflated archive bytes into records."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= max(need, 1):
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\nContent-Length: *(\d+)", held[:end + 2], re.I)
                if not length:
                    raise ValueError("a WARC record has no Content-Length")
                need = end + 4 + int(length[1]) + 4
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends inside a record")


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Inflate gzip data of one or more members, piece by piece."""
    member = zlib.decompressobj(GZIP)
    for data in chunks:
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)


def parse(data: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``; checks that the payload is whole."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    digest = b16encode(b32decode(fields["WARC-Payload-Digest"][5:])).decode().lower()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:-4]
        if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page(fields.get("WARC-Refers-To")), payload, size, digest


def _write(folder: str, date: str, limit: int):
    """Write pages to archives of one gzip stream each; returns their paths."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, written, names = None, 0, []
        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns):
                if out is None:
                    names.append(f"{root}/{uuid4().hex}.warc.gz")
                    out, packer, written = store.open_output_stream(names[-1], compression=None), zlib.compressobj(1, zlib.DEFLATED, GZIP), 0
                data = record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(packer.compress(data))
                written += len(data)
                if written >= limit:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])
    return run


def _normalise(folder: str, level: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                path, offset, index = f"{root}/{uuid4().hex}.warc.gz", 0, []
                with store.open_input_stream(name, compression=None) as data, store.open_output_stream(path, compression=None) as out:
                    for item in split_records(inflate(iter(lambda: data.read(CHUNK), b""))):
                        packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                        member = packer.compress(item) + packer.flush()
                        out.write(member)
                        index.append((offset, len(member)))
                        offset += len(member)
                with store.open_output_stream(path + ".idx", compression=None) as out:
                    out.write("".join(f"{at} {length}\n" for at, length in index).encode())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(index), pa.string()), *(pa.array([x[k] for x in index], pa.int64()) for k in (0, 1))],
                                                 ["archive", "offset", "length"])
    return run


def _read(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        names = [field.split()[0] for field in RECORDS.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
        name, data = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    if data:
                        data.close()
                    name, data = archive, store.open_input_file(archive)
                rows.append(parse(zlib.decompress(data.read_at(length, offset), GZIP)))
                size += rows[-1][5]
                if size > 16 * CHUNK:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)
        if data:
            data.close()
    return run


def mark_revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (``id``, ``url``, ``html``) with ``refers_to``: the largest id with an equal payload, if another's.

    Pages meet by digest without their text, and the few revisits join the pages by id and digest.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("digest", F.when(F.octet_length(payload) >= min_bytes, F.unhex(F.sha2(payload, 256))))
    digests = pages.where("digest is not null and id is not null").select("id", "digest")
    shared = digests.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    revisits = digests.join(shared, "digest").where("id < most").groupBy("id", "digest").agg(F.max("most").alias("refers_to"))
    return pages.join(revisits.hint("merge"), ["id", "digest"], "left").select("id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` to new archives below ``folder``, one gzip stream each; returns column ``archive``.

    Of pages with equal payloads of 1000 bytes or more, the one with the
    largest id is stored and the others refer to it. A NULL payload is empty.
    Pages with a NULL id are stored and read back with a NULL id. Pages that
    repeat an id are stored each. Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(mark_revisits(rows).mapInArrow(_write(folder, date, archive_bytes), "archive string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite gzip archives below ``folder`` with one member per record; returns the index of all records.

    Each new archive has its own index beside it, named after it with ``.idx``:
    a line per record with the member's offset and length. ``archives`` stay.
    """
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return materialize(spread.mapInArrow(_normalise(folder, level), INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` points to; revisits have a NULL ``payload``, but its size and digest."""
    return index.select("archive", "offset", "length").mapInArrow(_read(folder), RECORDS)
