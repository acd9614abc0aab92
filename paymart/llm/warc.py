"""Write web pages as WARC archives, the same bytes on every run, and read them back.

Pages are sorted by key into ranges whose bounds depend on the pages alone. Each
range fills its own files, every record compressed for itself, and a new file
starts when the next record would pass the size limit. Headers and digests are
made anew from the payload. Pages whose payload another page already holds become
revisit records without a payload. Files are written under temporary names, and
a manifest of all of them, written last, completes the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.ranges import with_ranges
from paymart.llm.storage import CommittedFile, new_folder, opened

FILE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
REVISIT_BYTES = 0
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, sha1 string, first_key string, last_key string"
RECORDS = "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One compressed record; fields are put in the given order."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields.items())]
    lines += [f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _identity(key: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}')}>"


def page_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """A response record, or a revisit record if the page refers to another."""
    fields = {"WARC-Record-ID": _identity(key), "WARC-Date": date, "Page-Key": "" if key is None else quote(key, safe=" ")}
    fields["WARC-Target-URI"] = quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _identity(refers_to), "Refers-To-Page-Key": quote(refers_to, safe=" "), "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{_digest(payload)}"}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record("response" if refers_to is None else "revisit", fields, head + (payload if refers_to is None else b""))


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> tuple[str, DataFrame]:
    """Write every page once and return the folder and the manifest of its files (columns ``MANIFEST``).

    Texts are written in UTF-8; null is an empty payload. Among pages of equal
    payload of at least ``revisit_bytes`` bytes, the one with the largest key is the response
    and the others revisit it; rows that repeat that key are responses too.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key_col).alias("key"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.concat(F.sha1("payload"), F.octet_length("payload").cast("string")))
    first = rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
    first = first.agg(F.max("key").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows, ranges = with_ranges(rows, "key", F.octet_length("payload"), range_bytes)
    other = rows.select("range", "key", "digest").join(first, "digest").filter(~F.col("key").eqNullSafe(F.col("holder")))
    # Payloads are shuffled once: what a page refers to travels as a row of its own, which sorts before the page.
    notes = other.select("range", "key", "digest", F.col("holder").alias("refers_to")).distinct()
    ordered = rows.unionByName(notes, allowMissingColumns=True).repartitionById(ranges, "range")
    ordered = ordered.sortWithinPartitions("range", "key", F.col("payload").isNotNull(), "digest", "url")
    ordered = ordered.withColumns({name: F.col(name).cast("string") for name in ("key", "refers_to")})
    folder = folder or new_folder(spark, "warc")
    opened(folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = entry = sha1 = noted = None
        done, holders = [], {}

        def close():
            if file:
                file.commit()
                done.append(entry | {"bytes": file.size, "sha1": sha1.hexdigest()})

        for batch in batches:
            columns = [batch.column(name) for name in ("range", "key", "url", "payload", "refers_to", "digest")]
            for row in zip(*columns):
                part, key, url, payload, refers_to, digest = (value.as_py() for value in row)
                if (part, key) != noted:
                    noted, holders = (part, key), {}
                if payload is None:
                    holders[digest] = refers_to
                    continue
                record = page_record(key, url, payload, holders.get(digest))
                new_range = entry is None or entry["range"] != part
                if new_range or file.size + len(record) > file_bytes:
                    close()
                    number = 0 if new_range else entry["number"] + 1
                    name = f"pages-{part:06d}-{number:05d}.warc.gz"
                    file, sha1 = CommittedFile(folder, name), hashlib.sha1()
                    entry = {"file": name, "range": part, "number": number, "records": 0, "first_key": key}
                    info = _record("warcinfo", {"WARC-Record-ID": _identity(name), "WARC-Date": DATE, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    file.write(info)
                    sha1.update(info)
                file.write(record)
                sha1.update(record)
                entry["records"], entry["last_key"] = entry["records"] + 1, key
        close()
        names = [field.split()[0] for field in MANIFEST.split(", ")]
        kinds = {"records": pa.int64(), "bytes": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], kinds.get(n, pa.string())) for n in names], names=names)

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return folder, spark.read.parquet(f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The uncompressed records of an archive, one at a time."""
    rest, parts, opener = b"", [], zlib.decompressobj(31)
    while data := rest or stream.read(1 << 20):
        parts.append(opener.decompress(data))
        rest = opener.unused_data
        if opener.eof:
            yield b"".join(parts)
            parts, opener = [], zlib.decompressobj(31)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict | None:
    """The fields of a page record, with its digests checked; None for other records."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in re.sub(r": ?(\r\n|$)", r": \1", head.decode()).split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and digest != _digest(payload):
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    plain = lambda name: unquote(fields[name]) if fields.get(name) else None
    return {
        "key": plain("Page-Key"),
        "url": fields["WARC-Target-URI"] or None,
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "refers_to": plain("Refers-To-Page-Key"),
        "payload": payload if response else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of an archive that ``write_archives`` completed: columns ``RECORDS``, one task per file."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = opened(folder)
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    found = filter(None, map(parse_record, _members(stream)))
                    while some := list(islice(found, 256)):
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in some], kinds.get(n, pa.string())) for n in names], names=names)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)
