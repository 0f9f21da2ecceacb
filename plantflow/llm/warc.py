"""Web archives (WARC) in the shared folder, with an index by which records are read.

Every task writes archives of its own, one gzip member per record, and returns an
index row for each: where the record lies, its URL and digest.  Readers sort selected index rows by place,
join neighbouring ones into one byte range, and read only these.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.sources.workspace import run_dir, written

#: Shorter payloads are always written out.
LEAST_REVISIT = 1000
#: A new archive starts beyond this size; ranges closer than GAP are read as one, of up to READ bytes;
#: a task reads ranges of about TASK bytes in all.
ARCHIVE_BYTES, GAP, READ, TASK = 1 << 30, 1 << 16, 1 << 23, 1 << 26

INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                   ("digest", pa.string()), ("page_id", pa.int64())])
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _member(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    digest = hashlib.sha1(payload).hexdigest()
    body = payload if refers_to is None else b""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    record = f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(record) + packer.flush(), digest


def _record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    payload = rest[: int(fields["Content-Length"])]
    whole = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": len(payload) if whole else int(fields["WARC-Payload-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": None if whole else number("WARC-Refers-To"), "payload": payload if whole else None}


def _file(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _archived(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, path = None, 0, ""
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0  # a retried task never writes to another's file
                    store, own = _file(path)
                    out = store.open_output_stream(own, compression=None)
                member, digest = _member(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date)
                out.write(member)
                rows.append({"archive": path, "offset": offset, "length": len(member), "url": page["url"], "digest": digest, "page_id": page["page_id"]})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, schema=INDEX)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the index: archive, offset, length, url, digest, page_id.

    Of equal payloads of at least 1000 bytes, that of the largest page_id is written out and the other
    pages' records refer to it.  A null html or url is empty.  Rows without page_id are left out,
    as no record could name them.  Rows that repeat a page_id have records of the same name.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).filter("page_id is not null")
    long = pages.select("page_id", F.octet_length("html").alias("size"), F.sha1("html").alias("digest")).filter(F.col("size") >= LEAST_REVISIT)
    long = written(long.select("page_id", "digest"), "payload-digests")
    kept = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = (long.join(kept, "digest").filter("page_id != refers_to")
                .select("page_id", F.col("digest").alias("own"), "refers_to").distinct())
    dealt = pages.join(revisits.hint("merge"), (pages.page_id == revisits.page_id) & (F.sha1("html") == F.col("own")), "left")
    folder = run_dir(pages.sparkSession, "archives")
    index = dealt.select(pages.page_id, "url", "html", "refers_to").mapInArrow(
        _archived(folder, date), "archive string, offset long, length long, url string, digest string, page_id long")
    return written(index, "archive-index")


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, source = None, None

    def read(group: list[dict]) -> pa.RecordBatch:
        first = group[0]["offset"]
        data = source.read_at(group[-1]["offset"] + group[-1]["length"] - first, first)
        return pa.RecordBatch.from_pylist([_record(zlib.decompress(data[x["offset"] - first : x["offset"] - first + x["length"]], wbits=31))
                                           for x in group], schema=RECORD)

    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            end = group[-1]["offset"] + group[-1]["length"] if group else 0
            if group and (row["archive"] != path or row["offset"] > end + GAP or row["offset"] + row["length"] > group[0]["offset"] + READ):
                yield read(group)
                group = []
            if row["archive"] != path:
                path = row["archive"]
                store, own = _file(path)
                source = store.open_input_file(own)
            group.append(row)
    if group:
        yield read(group)


def read_records(index: DataFrame) -> DataFrame:
    """Records that the rows of an index name: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and digest are those of the full payload; a revisit has no payload of its own.
    """
    part = F.floor(F.col("offset") / F.lit(READ))
    # The index is small beside the payloads, so the number of tasks follows what they will read.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK)
    rows = (index.select("archive", "offset", "length", part.alias("part")).repartition(tasks, "archive", "part")
            .sortWithinPartitions("archive", "offset"))
    return rows.select("archive", "offset", "length").mapInArrow(
        _fetched, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
