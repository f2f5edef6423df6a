"""Web archives (WARC 1.0): writing with revisit records, and reading in parallel by boundary chains.

Reading splits files at any byte. Each task looks for record starts in its stretch, checks them as
far as their own headers go, and emits where each candidate's successor would start. A payload may
hold bytes that look like a record, so a candidate proves nothing; but the first record starts at
offset 0 and every record names the next. Pointer jumping from offset 0 keeps the candidates on that
chain and drops the rest. Only then are records read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC, GZIP = b"WARC/1.", b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
ROLL_BYTES = 1 << 30
_READ = 1 << 16
RECORD = "file string, offset bigint, key bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _key(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit that names another."""
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(key)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {_record_id(refers_to)}")
    else:
        block += payload
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> None:
    """Write a record per row into archives under the new folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, those with the smallest key
    become responses and the others revisits of it. A null payload is empty; a payload whose keys
    are all null gives responses only. With ``compress`` each record is a gzip member of its own.

    Every task writes files under names of its own and reports them; Spark commits the reports of
    the attempts that count to ``path``/files, which is what readers go by.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")
    ).withColumn("digest", F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha2("payload", 256)))
    repeated = rows.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = repeated.where("n > 1 and digest is not null").select("digest", "first")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/archives")
        out, name, size, done = None, "", 0, []
        for batch in batches:
            for at in range(batch.num_rows):
                one, link, text, first = (batch.column(i)[at].as_py() for i in range(4))
                if out is None:
                    name = f"archives/{uuid.uuid4().hex}.warc" + ".gz" * compress
                    out, size = store.open_output_stream(f"{folder}/{name}", compression=None), 0
                data = record(one, link, text.encode("utf-8", "replace"), first, first is not None and one != first, date)
                if compress:
                    member = zlib.compressobj(6, wbits=31)
                    data = member.compress(data) + member.flush()
                out.write(data)
                size += len(data)
                if size >= ROLL_BYTES:
                    out.close()
                    done.append((name, size))
                    out = None
        if out is not None:
            out.close()
            done.append((name, size))
        if done:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=["file", "size"]), preserve_index=False)

    joined = rows.join(repeated, "digest", "left").select("key", "url", "payload", "first")
    joined.mapInArrow(write, "file string, size bigint").write.parquet(f"{path}/files")


def _end_of_record(source, offset: int, packed: bool) -> int | None:
    """Where the record that may start at ``offset`` would end; None if it can't be one."""
    source.seek(offset)
    if packed:
        member, begun = zlib.decompressobj(wbits=31), b""
        while not member.eof:
            data = source.read(_READ)
            if not data:
                return None
            try:
                text = member.decompress(data)
            except zlib.error:
                return None
            if len(begun) < len(MAGIC):
                begun += text[: len(MAGIC)]
                if not begun.startswith(MAGIC[: len(begun)]):
                    return None
        return source.tell() - len(member.unused_data) if begun.startswith(MAGIC) else None
    head = source.read(_READ)
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = source.read(_READ)
        if not more or len(head) > 1 << 24:
            return None
        head += more
    length = _headers(head[:end]).get("content-length", "")
    return offset + end + 4 + int(length) + 4 if length.isdigit() else None


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _candidates(source, size: int, begin: int, end: int, packed: bool):
    """(offset, successor) of everything in [begin, end) that looks like a record's start."""
    magic = GZIP if packed else MAGIC
    source.seek(begin)
    data = source.read(min(end + len(magic) - 1, size) - begin)
    at = data.find(magic)
    while at >= 0:
        successor = _end_of_record(source, begin + at, packed)
        if successor is not None and successor <= size:
            yield begin + at, successor
        at = data.find(magic, at + 1)


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates lie on the chain from offset 0, by pointer jumping.

    In round k the marked candidates mark those 2^k steps further on, so the rounds are the
    logarithm of the number of records. ``offsets`` must be in ascending order.
    """
    n = len(offsets)
    step = np.searchsorted(offsets, successors)
    step[step < n] = np.where(offsets[step[step < n]] == successors[step < n], step[step < n], n)
    step = np.append(step, n)
    marked = np.zeros(n + 1, bool)
    marked[:1] = n > 0 and offsets[0] == 0
    while True:
        ahead = marked.copy()
        ahead[step[marked]] = True
        if np.array_equal(ahead[:n], marked[:n]) and (step[marked] == n).all():
            return marked[:n]
        marked, step = ahead, step[step]


def _splits(files: DataFrame, split_bytes: int) -> int:
    """How many stretches the files have: as many tasks, however few bytes their rows take."""
    return files.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1


def record_boundaries(files: DataFrame, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(file, offset) of every record of ``files`` (file, size), paths relative to ``path``."""
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = files.select("file", "size", begins.alias("begin")).repartition(_splits(files, split_bytes), "file", "begin")

    def scan(batches):
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    end = min(row["begin"] + split_bytes, row["size"])
                    found = list(_candidates(source, row["size"], row["begin"], end, row["file"].endswith(".gz")))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["file"]] * len(found), pa.string()),
                        pa.array([a for a, _ in found], pa.int64()),
                        pa.array([b for _, b in found], pa.int64()),
                    ],
                    names=["file", "offset", "successor"],
                )

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        return pdf.loc[reachable(pdf["offset"].to_numpy(), pdf["successor"].to_numpy()), ["file", "offset"]]

    candidates = splits.mapInArrow(scan, "file string, offset bigint, successor bigint")
    return candidates.groupBy("file").applyInPandas(chain, "file string, offset bigint")


def _read_record(source, offset: int, packed: bool) -> tuple[dict[str, str], bytes]:
    end = _end_of_record(source, offset, packed)
    source.seek(offset)
    data = source.read(end - offset)
    if packed:
        data = zlib.decompress(data, wbits=31)
    head, _, block = data.partition(b"\r\n\r\n")
    return _headers(head), block[:-4]


def read_archives(spark: SparkSession, path: str, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives under ``path``, with the columns of :data:`RECORD`.

    Length and digest of a response are taken from the payload read, those of a revisit from its
    headers. ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    files = spark.read.parquet(f"{path}/files")
    boundaries = record_boundaries(files, path, split_bytes)
    dealt = boundaries.repartition(_splits(files, split_bytes), "file", F.floor(F.col("offset") / split_bytes))

    def read(batches):
        store, folder = fs.FileSystem.from_uri(path)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(f"{folder}/{file}")
                headers, block = _read_record(source, offset, file.endswith(".gz"))
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers.get("warc-type") == "revisit"
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                rows.append(
                    {
                        "file": file,
                        "offset": offset,
                        "key": _key(headers.get("warc-record-id")),
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers.get("warc-type"),
                        "refers_to": _key(headers.get("warc-refers-to")),
                        "payload_bytes": int(_headers(http).get("content-length", 0)) if revisit else len(payload),
                        "payload_digest": digest if revisit else payload_digest(payload),
                        "payload": payload if payloads and not revisit else None,
                    }
                )
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD.split(", ")])
    return dealt.mapInArrow(read, RECORD)
