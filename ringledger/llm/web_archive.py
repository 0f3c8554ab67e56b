"""Web pages in WARC files packaged as ZIP archives, written and read in parallel.

An archive holds ``archive/data.warc.gz``, one compressed record per page, and
``indexes/index.cdxj``, which gives each record's place.  Both are stored
without further compression, so a record is read by its byte range alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.staging import staged
from ringledger.llm.zip_members import data_start, stored_members
from ringledger.session import new_work_dir

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 32 << 20


def mark_revisits(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Pages as records to write: ``page_id``, ``url``, ``payload``, ``digest``, ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ID is kept whole and the others refer to it.  Rows that share that
    largest ID are all kept whole.  A NULL payload is empty.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    records = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                           payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    large = F.octet_length("payload") >= least_bytes
    first = (records.where(large).groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
             .where("copies > 1 and kept_id is not null").drop("copies"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")) & F.col("kept_id").isNotNull(), F.col("kept_id"))
    return (records.join(first, "digest", "left")
            .select("page_id", "url", "payload", "digest", refers.alias("refers_to")))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def warc_record(page: dict, written: str) -> bytes:
    """One record: the HTTP header, and the payload unless it is a revisit."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": written,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    } | ({"WARC-Refers-To": _record_id(page["refers_to"]), "WARC-Profile": REVISIT} if revisit else {}) | {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write_archive(path: str, pages: Iterator[dict], most_bytes: int, written: str) -> tuple[str, int, int]:
    """Fill one archive until it is large enough or the pages end."""
    store, inside = fs.FileSystem.from_uri(path)
    store.create_dir(inside.rpartition("/")[0])
    at, lines = 0, []
    with store.open_output_stream(inside) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(WARC, "w", force_zip64=True) as warc:
            for page in pages:
                data = gzip.compress(warc_record(page, written), 6, mtime=0)
                warc.write(data)
                place = json.dumps({"offset": at, "length": len(data), "digest": page["digest"]})
                lines.append(f"{quote(page['url'] or 'about:blank')} {re.sub(r'[^0-9]', '', written)} {place}\n")
                at += len(data)
                if at >= most_bytes:
                    break
        archive.writestr(INDEX, "".join(sorted(lines)))
    return path, len(lines), store.get_file_info(inside).size


def write_archives(records: DataFrame, folder: str, most_bytes: int = 256 << 20) -> DataFrame:
    """Write ``records`` (see ``mark_revisits``) as archives under ``folder``.

    Returns ``path``, ``records`` and ``bytes`` of each archive.  Every attempt
    of a task writes files of its own, and only those listed here count.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in _rows(batch))
        for first in pages:
            done = _write_archive(f"{folder}/{uuid.uuid4().hex}.wacz", itertools.chain([first], pages), most_bytes, written)
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), done))])

    return staged(records.mapInArrow(write, "path string, records long, bytes long"), "archive-list")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):  # one page at a time in memory besides the batch
        yield batch.slice(i, 1).to_pylist()[0]


def locate_records(archives: DataFrame) -> DataFrame:
    """Byte range of every record, from the archives' directories and indexes."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, inside = fs.FileSystem.from_uri(path)
            with store.open_input_file(inside) as file:
                members = {m.name: m for m in stored_members(file, file.size())}
                start = data_start(file, members[WARC])
                file.seek(data_start(file, members[INDEX]))
                places = [json.loads(line.split(b" ", 2)[2]) for line in file.read(members[INDEX].size).splitlines()]
            for i in range(0, len(places), 10_000):
                part = places[i:i + 10_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(part)), pa.array([start + p["offset"] for p in part], pa.int64()),
                    pa.array([p["length"] for p in part], pa.int64())], ["path", "start", "length"])

    return archives.select("path").mapInArrow(locate, "path string, start long, length long")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.

    Digests of whole records are taken from the payload that was read; a
    revisit gives those of the page it refers to.
    """
    tasks = 1 + (archives.agg(F.sum("bytes")).first()[0] or 0) // READ_BYTES
    tasks = max(tasks, archives.sparkSession.sparkContext.defaultParallelism)
    spread = locate_records(archives).repartition(tasks, "path", F.floor(F.col("start") / (READ_BYTES // 32)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, places in _by_path(batch):
                store, inside = fs.FileSystem.from_uri(path)
                with store.open_input_file(inside) as file:
                    rows += [_describe(gzip.decompress(file.read_at(length, start))) for start, length in places]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def _by_path(batch: pa.RecordBatch) -> Iterable[tuple[str, list[tuple[int, int]]]]:
    groups: dict[str, list[tuple[int, int]]] = {}
    for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))):
        groups.setdefault(path, []).append((start, length))
    return [(path, sorted(places)) for path, places in groups.items()]


def _describe(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    fields, http, payload = parse_record(data)
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (_page_id(fields["WARC-Record-ID"]), int(http["Content-Length"]), stated, fields["WARC-Type"],
            _page_id(fields.get("WARC-Refers-To")))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back.

    Repeated rows and NULL IDs each give a record; other columns are ignored.
    """
    folder = new_work_dir(pages.sparkSession, "web-archives")
    return read_archives(write_archives(mark_revisits(pages), folder))
