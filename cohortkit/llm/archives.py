"""Web archives (WARC): write pages, and read archives back past any damage.

Every record is a gzip member of its own. Pages with equal payloads are stored
once: the page with the smallest id holds the payload, the others refer to it.

The reader checks each record (version line, lengths, digests). When one
fails, it searches on for the next gzip member or version line at which a valid
record begins, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import new_folder, store

RECORDS = (
    "archive string, offset long, length long, problem string, record_type string, record_id string,"
    " refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)
_STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WINDOW = 1 << 20


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record, as a gzip member."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    fields |= {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, file_bytes: int = 256 << 20) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record; returns the files.

    A page refers to the page with the smallest id among those of equal payload,
    if the payload has at least ``least_bytes``. A null html is an empty payload;
    rows that share the smallest page_id all hold theirs; a null page_id counts
    as the largest, and gets a random record id. Files end at ``file_bytes``.

    The returned table (archive, records) lists the files of the attempts that
    Spark accepted. A task that is run again writes a new file, so files that a
    lost executor left behind are never read.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    shared = pages.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisit = (F.octet_length("html") >= least_bytes) & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    rows = pages.join(shared, "sha", "left").select("page_id", "url", "html", F.when(revisit, F.col("first")).cast("string").alias("refers_to"), F.col("page_id").cast("string").alias("page"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            for page, url, html, refers_to in zip(batch.page, batch.url, batch.html, batch.refers_to, strict=True):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = _record(page, url, html.encode(), refers_to, date)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    out.close()
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    return store(rows.select("page", "url", "html", "refers_to").mapInPandas(write, "archive string, records long"), "archive-list")


def _member(file, offset: int, probe: bool = False) -> tuple[bytes, int]:
    """The bytes of the gzip member at ``offset`` and where it ends; ``probe``: only its first."""
    unpack, data, at = zlib.decompressobj(31), [], offset
    while not unpack.eof:
        piece = file.read_at(256 if probe else 1 << 16, at)
        if not piece:
            raise ValueError("the file ends within a gzip member")
        data.append(unpack.decompress(piece))
        at += len(piece)
        if probe:
            break
    return b"".join(data), at - len(unpack.unused_data)


def _parse(file, offset: int, payloads: bool) -> tuple[dict, int]:
    """The record at ``offset`` and where it ends. Raises ValueError or zlib.error if a check fails."""
    begin = file.read_at(10, offset)
    if begin.startswith(b"\x1f\x8b"):
        data, end = _member(file, offset)
    else:
        head, at = b"", offset
        while b"\r\n\r\n" not in head and begin.startswith(b"WARC/1.") and len(head) < _WINDOW and (piece := file.read_at(4096, at)):
            head, at = head + piece, at + len(piece)
        length = re.search(rb"\r\nContent-Length: *([0-9]+)\r\n", head.partition(b"\r\n\r\n")[0] + b"\r\n", re.I)
        end = offset + head.find(b"\r\n\r\n") + 8 + int(length[1]) if length else offset
        if end > file.size():
            raise ValueError("the file ends within a record")
        data = file.read_at(end - offset, offset)
    head, _, body = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields.get("content-length", "-1"))
    if length != len(body) - 4 or not body.endswith(b"\r\n\r\n"):
        raise ValueError("the length does not fit")
    block, kind = body[:-4], fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), len(payload)
    if kind == "revisit":
        told = re.search(rb"\r\nContent-Length: *([0-9]+)", http, re.I)
        size = int(told[1]) if told else None
    for name, part in (("warc-block-digest", block), *([("warc-payload-digest", payload)] if kind != "revisit" else [])):
        if fields.get(name, "").startswith("sha1:") and fields[name][5:] != _digest(part):
            raise ValueError(f"{name} does not fit")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or (None if kind == "revisit" else _digest(payload)), "payload": payload if payloads and kind != "revisit" else None,
    }, end


def _next_start(file, offset: int) -> int:
    """Where, from ``offset`` on, the next record may begin: at a version line, or a gzip member that opens with one."""
    while window := file.read_at(_WINDOW, offset):
        for found in _STARTS.finditer(window):
            at = offset + found.start()
            try:
                if found[0][:1] == b"W" or _member(file, at, probe=True)[0].startswith(b"WARC/1."):
                    return at
            except zlib.error:
                pass
        offset += max(1, len(window) - 9) if len(window) == _WINDOW else len(window)
    return file.size()


def salvage(file, payloads: bool = True) -> Iterator[dict]:
    """All records of an open archive, and a row with a ``problem`` for each damaged run of bytes."""
    offset, bad, problem, size = 0, None, "", file.size()
    while offset < size:
        try:
            row, end = _parse(file, offset, payloads)
        except (ValueError, zlib.error) as e:
            bad, problem = (offset, str(e)) if bad is None else (bad, problem)
            offset = _next_start(file, offset + 1)
            continue
        if bad is not None:
            yield {"offset": bad, "length": offset - bad, "problem": problem}
            bad = None
        yield row | {"offset": offset, "length": end - offset}
        offset = end
    if bad is not None:
        yield {"offset": bad, "length": size - bad, "problem": problem}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in column ``archive``, and their damaged byte ranges.

    A row with a ``problem`` is such a range (offset, length); all others are
    records. An empty file has no rows. Each file is read record by record, so a
    task holds one record at a time. ``payloads=False`` leaves the payloads out.
    """
    names = [x.split()[0] for x in RECORDS.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch.archive:
                files, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with files.open_input_file(path) as file:
                    for row in salvage(file, payloads):
                        rows.append(row | {"archive": archive})
                        held += len(row.get("payload") or b"") + 500
                        if held > 16 << 20:
                            yield _frame(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    # Dealt out in turn: by key, Spark would join the short list of names into one task again.
    spread = archives.select("archive").distinct()
    return spread.repartition(max(1, min(spread.count(), 100_000))).mapInPandas(read, RECORDS)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names, dtype=object)
    return out.where(out.notna(), None).astype({"offset": "int64", "length": "int64", "payload_bytes": "Int64"})
