"""Writing pages to WARC archives, and reading archives even where they are damaged.

The reader checks every record. After a failed check it looks for the next place where a valid
record begins, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import tempfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.storage import open_folder, stored, written_file
from timetidy.sources.tables import new_output_dir, read_table

ARCHIVE_BYTES = 32 << 20  # an archive is closed once it holds this much
CHUNK = 1 << 18
PIECE = 64  # a damaged chunk is unpacked again in steps of this size, up to the damage
HELD_BYTES = 32 << 20  # a gzip member's content beyond this goes to an unnamed local file
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
LEAST_REVISIT = 1_000  # bytes of payload from which a repeated page is written as a revisit
PAGE_ID = "urn:page:"
SHA1_FIELD = len("sha1:") + 40


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One uncompressed record: a response with the page, or a revisit that names the response."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}", "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the archives' paths.

    Of rows with equal payloads of at least 1,000 bytes, the one with the largest page_id is
    written as a response and the others as revisits of it. A null html is an empty payload. Each
    record is a gzip member of its own.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    repeated = stored(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= LEAST_REVISIT)
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-pages",
    )
    rows = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")))

    def write(batches):
        held, size = [], 0

        def closed():
            return pa.RecordBatch.from_pydict({"path": [written_file(folder, ".warc.gz", *held)]})

        for batch in batches:
            for at in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (c[at].as_py() for c in batch.columns)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                held.append(packer.compress(record_bytes(page_id, url, (html or "").encode(), digest, refers_to, date)) + packer.flush())
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    held, size = [], 0
        if held:
            yield closed()

    return stored(rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string"), "archives")


def _find(file, size: int, at: int, marks: tuple[bytes, ...]) -> int:
    """The first place from ``at`` on where one of the marks stands, or the end of the file."""
    while at < size:
        data = file.read_at(CHUNK + 16, at)
        found = [i for i in (data.find(m) for m in marks) if 0 <= i]
        if found:
            return at + min(found)
        at += CHUNK
    return size


def _unpacked(unpacker, data: bytes) -> tuple[bytes, bool]:
    """What ``data`` unpacks to, up to the first damaged piece, and whether there is one."""
    before = unpacker.copy()
    try:
        return unpacker.decompress(data), False
    except zlib.error:
        parts = []
        with suppress(zlib.error):
            for k in range(0, len(data), PIECE):
                parts.append(before.decompress(data[k : k + PIECE]))
        return b"".join(parts), True


def _member(file, size: int, at: int) -> tuple[pa.NativeFile, int, bool]:
    """The content of the gzip member at ``at`` as a file, where the member ends, and whether it is
    damaged; then the content is what comes before the damage."""
    unpacker, content, damaged = zlib.decompressobj(31), tempfile.SpooledTemporaryFile(HELD_BYTES), False
    while not (unpacker.eof or damaged):
        data = file.read_at(CHUNK, at)
        part, damaged = _unpacked(unpacker, data) if data else (b"", True)
        at += len(data) - len(unpacker.unused_data)
        if not content.tell() and not VERSION.startswith(part[: len(VERSION)]):
            raise ValueError("the member does not begin with a record")
        content.write(part)
    return pa.PythonFile(content, "r"), at, damaged


def _plain(file, size: int, at: int) -> tuple[bytes, int]:
    """The uncompressed record at ``at``, and where it ends."""
    head = b""
    while b"\r\n\r\n" not in head:
        data = file.read_at(4096, at + len(head))
        if not data or len(head) > CHUNK:
            raise ValueError("the record has no end of its header")
        head += data
    begin = head.index(b"\r\n\r\n") + 4
    end = at + begin + int(_fields(head[:begin])["content-length"]) + 4
    if end > size:
        raise ValueError("the record is cut off")
    return file.read_at(end - at, at), end


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _checked(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and block, if its version, length, end and digest are right."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    wanted = fields.get("warc-block-digest", "")
    if not data.startswith(VERSION) or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record is not as long as it says")
    if wanted.startswith("sha1:") and len(wanted) == SHA1_FIELD and hashlib.sha1(block).hexdigest() != wanted[5:].lower():
        raise ValueError("the record's digest differs")
    return fields, block


def salvaged(file, size: int) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Every valid record of an archive as offset, length, fields and block; a gap has no fields.

    Compressed and plain records may alternate, and a gzip member may hold many records: those, and
    gaps between them, all have the member's offset and length. A damaged member is a gap as a
    whole, but the records before the damage are kept if their own digest confirms them. Only two
    records are held in memory at a time.
    """
    at = gap = 0
    while at < size:
        start, others = file.read_at(len(VERSION), at), iter(())
        try:
            if start.startswith(MEMBER):
                content, end, damaged = _member(file, size, at)
                others = salvaged(content, content.size())
                if damaged:
                    for _, _, fields, block in others:
                        if fields and len(fields.get("warc-block-digest", "")) == SHA1_FIELD:
                            yield at, end - at, fields, block
                    raise ValueError("the member is damaged")
                found = [(fields, block) for _, _, fields, block in islice(others, 2)]  # a gap may come first
                if all(fields is None for fields, _ in found):
                    raise ValueError("the member holds no valid record")
            elif start == VERSION:
                data, end = _plain(file, size, at)
                found = [_checked(data)]
            else:
                raise ValueError("no record begins here")
        except (ValueError, KeyError, zlib.error):
            at = _find(file, size, at + 1, (MEMBER, VERSION))
            continue
        if gap < at:
            yield gap, at - gap, None, b""
        for fields, block in chain(found, ((fields, block) for _, _, fields, block in others)):
            yield at, end - at, fields, block
        at = gap = end
    if gap < size:
        yield gap, size - gap, None, b""


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives in ``paths`` (path), one archive per task at a time.

    Returns path, offset, length, record_type (``gap`` for quarantined bytes), fields (names in
    lower case) and payload (the block without its HTTP header; null for a gap).
    """
    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, local = open_folder(path)
                with system.open_input_file(local) as file:
                    held, size = [], 0
                    for offset, length, fields, block in salvaged(file, file.size()):
                        if fields and fields.get("content-type", "").startswith("application/http"):
                            block = block.partition(b"\r\n\r\n")[2]
                        kind = fields.get("warc-type", "") if fields is not None else "gap"
                        held.append((path, offset, length, kind, list((fields or {}).items()), block if fields is not None else None))
                        size += len(block)
                        if size > (4 << 20) or len(held) >= 1000:
                            yield _records(held)
                            held, size = [], 0
                    if held:
                        yield _records(held)

    return paths.select("path").mapInArrow(read, "path string, offset bigint, length bigint, record_type string, fields map<string,string>, payload binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary())
    names = ("path", "offset", "length", "record_type", "fields", "payload")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read them back, and describe every record.

    Returns page_id, payload_bytes and payload_digest (of the full payload, for revisits too),
    record_type and refers_to (the response's page_id for a revisit). Rows that repeat a page_id
    give a record each; a null page_id is read back as null. No rows give no archives.
    """
    paths = write_archives(pages, folder)
    number = lambda name: F.nullif(F.regexp_extract(F.col("fields")[name], PAGE_ID + "(-?[0-9]*)>", 1), F.lit("")).cast("bigint")
    http_length = F.coalesce(F.length("payload"), F.lit(0)).cast("long")
    records = read_archives(paths.repartition(max(1, paths.count()))).where("record_type <> 'gap'").select(
        number("warc-record-id").alias("page_id"), http_length.alias("size"), "record_type", number("warc-refers-to").alias("refers_to"),
        F.when(F.col("record_type") == "revisit", F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
    )
    records = stored(records, "records")
    responses = records.where("refers_to is not null").select("refers_to").distinct().join(
        records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("full")).distinct(), "refers_to"
    )
    return records.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("full", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as records of archives in the shared folder."""
    return archived_pages(read_table(spark, tables_dir, "pages"), new_output_dir(spark, "warc"))
