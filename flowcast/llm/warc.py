"""Web archives: writing pages as WARC records and reading them back, also from damaged files."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.documents import even_tasks, original_id, ranked_id
from flowcast.llm.files import read_file, write_file

_VERSION = b"WARC/1.1\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
_MEMBER = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _address(url: str | None) -> str:
    """A url on one header line; pages without one get an empty address."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url or "")


def _record_name(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"


def format_record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that leaves the payload to the page it refers to."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_name(page),
        "WARC-Date": date,
        "WARC-Target-URI": _address(url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "X-Page-ID": str(page),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _IDENTICAL, "WARC-Refers-To": _record_name(refers_to), "X-Refers-To-Page": str(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return _VERSION + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Salvaged:
    """Records of an archive file and the byte ranges that hold none."""

    records: list[dict] = field(default_factory=list)
    gaps: list[tuple[int, int, str]] = field(default_factory=list)


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at a position, checked, and where it ends."""
    version = _VERSION_LINE.match(data, at)
    end = data.find(b"\r\n\r\n", at)
    if not version or end < 0:
        raise ValueError("no record header")
    head = {}
    for line in data[version.end() : end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("broken header line")
        head[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = head.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    block = data[end + 4 : end + 4 + int(size)]
    if data[end + 4 + int(size) : end + 8 + int(size)] != b"\r\n\r\n":
        raise ValueError("record cut off or of another length")
    if head.get("warc-block-digest", "").startswith("sha1:") and head["warc-block-digest"][5:] != _digest(block):
        raise ValueError("block digest differs")
    is_http = head.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    if not _payload_fits(head, http, payload):
        raise ValueError("payload digest differs")
    return {"head": head, "http": http, "payload": payload}, end + 8 + int(size)


def _payload_fits(head: dict, http: bytes, payload: bytes) -> bool:
    """Whether a payload has its digest, where that can be told: revisits have no payload, coded ones may be digested decoded."""
    wanted = head.get("warc-payload-digest", "")
    unclear = head.get("warc-type") == "revisit" or "warc-truncated" in head or re.search(rb"(?i)^(transfer|content)-encoding:", http, re.M)
    return bool(unclear) or not re.fullmatch("sha1:[A-Z2-7]{32}", wanted) or wanted[5:] == _digest(payload)


def _inflate(data: bytes, at: int) -> tuple[bytes | None, int, str]:
    """The content of the gzip member at a position, its end, and what is wrong with it if it can't be read."""
    reader, parts = zlib.decompressobj(31), []
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + _READ_BYTES]))
            at += _READ_BYTES
    except zlib.error as error:
        return None, at, str(error)
    if not reader.eof:
        return None, at, "member cut off"
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data), ""


def _salvage_plain(data: bytes, found: Salvaged, offset: int = 0, whole: bool = False) -> None:
    """Records of uncompressed bytes; after a failed check, from the next version line on."""
    at = 0
    while at < len(data):
        try:
            record, end = _parse(data, at)
        except ValueError as why:
            later = _VERSION_LINE.search(data, at + 1)
            end = later.start() if later else len(data)
            found.gaps.append((offset, offset + len(data), str(why)) if whole else (at, end, str(why)))
        else:
            found.records.append(record)
        at = end


def salvage(data: bytes) -> Salvaged:
    """Read all records of an archive that pass their checks.

    In compressed archives each record is a gzip member of its own. Where a
    member or record is damaged, reading goes on at the next valid start, and the
    bytes between (of the file as stored) are listed as a gap with the reason. A
    compressed member is listed whole if a record in it fails.
    """
    found = Salvaged()
    at = 0
    while at < len(data):
        if _VERSION_LINE.match(data, at):
            member = data.find(_MEMBER, at)
            plain = Salvaged()
            end = len(data) if member < 0 else member
            while end < len(data) and not _is_member(data, end):
                member = data.find(_MEMBER, end + 1)
                end = len(data) if member < 0 else member
            _salvage_plain(data[at:end], plain)
            found.records += plain.records
            found.gaps += [(at + a, at + b, why) for a, b, why in plain.gaps]
            at = end
            continue
        text, end, why = _inflate(data, at) if data.startswith(_MEMBER, at) else (None, at, "no record starts here")
        if text is not None:
            _salvage_plain(text, found, at, whole=True)
            found.gaps = [(a, end if a == at else b, w) for a, b, w in found.gaps]
        else:
            end = _next_start(data, at + 1)
            found.gaps.append((at, end, why))
        at = end
    return found


def _is_member(data: bytes, at: int) -> bool:
    """Whether a gzip member with a record begins here."""
    try:
        return bool(_VERSION_LINE.match(zlib.decompressobj(31).decompress(data[at : at + 1024], 16)))
    except zlib.error:
        return False


def _next_start(data: bytes, at: int) -> int:
    """The next version line or valid member, or the end."""
    version = _VERSION_LINE.search(data, at)
    last = version.start() if version else len(data)
    member = data.find(_MEMBER, at, last)
    while member >= 0 and not _is_member(data, member):
        member = data.find(_MEMBER, member + 1, last)
    return last if member < 0 else member


def _compress(record: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(record) + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: dt.datetime = dt.datetime(2000, 1, 1),
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32_000_000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to compressed archives of about ``archive_bytes`` in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is stored; the others are revisits that refer to it. A
    null page is an empty payload. Copies meet as digests only, which Spark sums
    up before it moves them. All executors must reach ``folder``. Returns the
    list of archives, which is stored there too: ``archive`` and ``n_records``.

    Of rows that share an id and a payload, all are responses if they come
    first. Rows without an id rank last.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "utf-8"), F.lit(b""))
    rank = ranked_id(F.col(id_col))
    digests = pages.select(rank.alias("id"), F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload)).alias("digest"))
    digests = digests.where(F.col("size") >= min_revisit_bytes).select("id", "digest")
    shared = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = digests.join(shared.select("digest", "first"), "digest").where("id > first").distinct()
    when = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size, number, part = 0, 0, 0

        def flush() -> pa.RecordBatch:
            name = f"pages-{part:06d}-{number:06d}.warc.gz"
            return pa.RecordBatch.from_pylist([{"archive": write_file(folder, name, b"".join(held)), "n_records": len(held)}])

        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                html = (row["html"] or "").encode()
                held.append(_compress(format_record(row["id"], row["url"], html, row["first"], when)))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    (
        pages.select(
            rank.alias("id"), F.unhex(F.sha1(payload)).alias("digest"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
        )
        .join(revisits, ["id", "digest"], "left")
        .select("id", "url", "html", "first", F.spark_partition_id().alias("part"))
        .mapInArrow(archives, "archive string, n_records long")
        .write.parquet(f"{folder}/archives")
    )
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archive files, and what had to be left out.

    Returns ``archive``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``
    and ``payload_digest`` (both of the full payload, also for revisits),
    ``refers_to`` (a page id), ``payload`` (null for revisits) and ``gap``: for
    damaged stretches, where they start and end in the file and why; the other
    columns are null there. A response whose payload doesn't match its digest is
    such a stretch.
    """
    kind = pa.schema(
        [
            ("archive", pa.string()),
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
            ("gap", pa.struct([("start", pa.int64()), ("end", pa.int64()), ("reason", pa.string())])),
        ]
    )

    def page(archive: str, record: dict) -> dict:
        head, payload = record["head"], record["payload"]
        is_revisit = head.get("warc-type") == "revisit"
        size = re.search(rb"(?i)^content-length:\s*(\d+)", record["http"], re.M)
        refers_to = head.get("x-refers-to-page")
        return {
            "archive": archive,
            "page_id": int(head["x-page-id"]) if "x-page-id" in head else None,
            "url": head.get("warc-target-uri"),
            "record_type": head.get("warc-type"),
            "payload_bytes": int(size[1]) if is_revisit and size else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if is_revisit else _digest(payload),
            "refers_to": int(refers_to) if refers_to else None,
            "payload": None if is_revisit else payload,
        }

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                found = salvage(read_file(archive))
                rows = [page(archive, x) for x in found.records]
                rows += [{"archive": archive, "gap": {"start": a, "end": b, "reason": why}} for a, b, why in found.gaps]
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 1000], kind)

    schema = (
        "archive string, page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
        " refers_to long, payload binary, gap struct<start: long, end: long, reason: string>"
    )
    read = even_tasks(archives.select("archive"), "archive").mapInArrow(records, schema)
    return read.withColumns({"page_id": original_id(F.col("page_id")), "refers_to": original_id(F.col("refers_to"))})
