"""Web pages as WARC records in ZIP packages, and a reader that fetches records by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zipfile
from collections.abc import Callable, Iterator
from struct import unpack, unpack_from
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import file_system, fresh_path, pinned, saved, write_file

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATORS = "archive string, offset long, length long, url string, record_type string, digest string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


class Member(NamedTuple):
    """A file in a ZIP package, with the place of its local header."""

    name: str
    method: int
    size: int
    header: int


def zip_members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """The members listed in a ZIP package's central directory, by name.

    ``read(offset, length)`` fetches a byte range of a package of ``size`` bytes. Counts,
    sizes and offsets too large for the plain directory come from its ZIP64 records.
    """
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, offset = unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (end64,) = unpack_from("<Q", tail, end - 12)
        count, length, offset = unpack_from("<QQQ", read(end64, 56), 32)
    directory, at, members = read(offset, length), 0, {}
    for _ in range(count):
        flags, method = unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = unpack_from("<IIHHH", directory, at + 20)
        (header,) = unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, for those fields only that are full
                values = iter(unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        members[name] = Member(name, method, full, header)
        at += 46 + n_name + n_extra + n_comment
    return members


def stored_at(read: Callable[[int, int], bytes], member: Member) -> int:
    """Where the bytes of a stored member start in its package."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    n_name, n_extra = unpack("<HH", read(member.header + 26, 4))
    return member.header + 30 + n_name + n_extra


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """A page's digest and its WARC record: a response, or a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x-page:{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": _uri(url), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response"}
    if kind == "revisit":
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    head["Content-Length"] = len(block)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "")
    return digest, f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _uri(url: str | None) -> str:
    return UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC records; returns ``(archive, records)``.

    Each task packs its pages into one ZIP package of stored members: a WARC file whose
    records are compressed one by one, and an index of their places. Of the pages whose
    payloads are equal and at least ``min_revisit_bytes`` long, the one with the smallest
    ``page_id`` is the response and the others are revisits that refer to it. A NULL ``html``
    is an empty payload. Repeated rows with the smallest id are all responses, and a page
    with a NULL ``page_id`` is never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    shared = saved(keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first_id"), "shared-payloads")
    joined = keyed.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.expr("nullif(first_id, page_id)").alias("refers_to"))

    def write_package(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, index = f"{path}/pages-{TaskContext.get().partitionId():06d}.wacz", []

        def write(stream) -> None:
            with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    at = 0
                    for batch in batches:
                        for page_id, url, html, refers_to in zip(*(batch[c].astype(object).where(
                                batch[c].notna(), None) for c in batch.columns)):
                            page_id, refers_to = (None if v is None else int(v) for v in (page_id, refers_to))
                            digest, record = _record(page_id, url, html.encode("utf-8", "replace"), refers_to, date)
                            packed = gzip.compress(record, 6, mtime=0)
                            member.write(packed)
                            index.append((_uri(url), {"url": url, "digest": f"sha1:{digest}", "offset": at,
                                                      "length": len(packed), "filename": "data.warc.gz",
                                                      "type": "response" if refers_to is None else "revisit"}))
                            at += len(packed)
                stamp = re.sub(r"\D", "", date)
                package.writestr(INDEX_MEMBER, "".join(
                    f"{key or '-'} {stamp} {json.dumps(entry)}\n" for key, entry in sorted(index, key=lambda x: x[0])))

        write_file(name, write)
        if index:
            yield pd.DataFrame({"archive": [name], "records": [len(index)]})

    return pinned(joined.mapInPandas(write_package, "archive string, records long"))


def _ranges(path: str) -> tuple[Callable[[int, int], bytes], int]:
    """A function that reads byte ranges of a file, and the file's size."""
    system, name = file_system(path)
    file = system.open_input_file(name)
    return (lambda offset, length: file.read_at(length, offset)), file.size()


def archive_index(archives: DataFrame) -> DataFrame:
    """Where each record of the packages in ``archives (archive)`` is, from their own indexes.

    Returns ``archive, offset, length, url, record_type, digest``; offsets are from the start
    of the package. Filter these rows to fetch single pages.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for batch in batches for a in batch.archive):
            read, size = _ranges(archive)
            members = zip_members(read, size)
            start = {name: stored_at(read, m) for name, m in members.items() if name.startswith("archive/")}
            for name, member in members.items():
                if name.startswith("indexes/") and member.size:
                    lines = read(stored_at(read, member), member.size).decode().splitlines()
                    entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
                    yield pd.DataFrame([(archive, start[f"archive/{e['filename']}"] + e["offset"], e["length"],
                                         e["url"], e["type"], e["digest"]) for e in entries],
                                       columns=[c.split()[0] for c in LOCATORS.split(", ")])
    return archives.select("archive").repartition(max(1, archives.count())).mapInPandas(locate, LOCATORS)


def read_records(places: DataFrame) -> DataFrame:
    """Fetch the records at ``places (archive, offset, length)``, each by its byte range.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Size and digest
    of a response are taken from its payload; a revisit states those of the page it refers to.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, read = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(batch.archive, batch.offset, batch.length):
                if archive != name:
                    name, (read, _) = archive, _ranges(archive)
                rows.append(parse_record(gzip.decompress(read(int(offset), int(length)))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
    return places.select("archive", "offset", "length").mapInPandas(fetch, RECORDS)


def parse_record(record: bytes) -> tuple:
    """The fields of :func:`read_records` from one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, size, digest = fields["warc-type"], len(payload), fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(_fields(http)["content-length"])
    return _page(fields["warc-record-id"]), size, digest, kind, _page(fields.get("warc-refers-to", ""))


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _page(record_id: str) -> int | None:
    number = re.fullmatch(r"<urn:x-page:(-?\d+)>", record_id)
    return int(number[1]) if number else None


def run_warc_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table and return what the archives hold for every page."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), fresh_path(spark, "warc"))
    return read_records(archive_index(archives))
