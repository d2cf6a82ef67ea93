"""Write pages to compressed WARC archives and read them back.

Every record is a Zstandard frame of its own, compressed with a dictionary
that was built from a sample of the pages. The dictionary travels in the
archive: in a skippable frame ahead of the records. Spark's text writer
writes the files, so archives are committed like any other output, on every
file system Spark knows. It needs a mark between rows; an empty skippable
frame serves, which readers of such files pass over.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MARK = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
DICTIONARY_BYTES = 112_640
# The dictionary is built from so many pages at most, and so many characters of each.
SAMPLE_PAGES, SAMPLE_CHARACTERS = 2000, 16_384
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, "
                 "payload_digest string, payload binary")


def build_dictionary(pages: DataFrame, payload: str = "html") -> bytes:
    """A Zstandard dictionary from a bounded sample of the pages; empty if there is nothing to learn from."""
    text = F.substring(payload, 1, SAMPLE_CHARACTERS)
    texts = pages.select(text.alias("text"), F.xxhash64(text).alias("hash")).where(F.length("text") > 0)
    # Only hashes are sorted, so that no task sends more than the pages that are chosen in the end.
    last = texts.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    rows = texts.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]) if last is not None else texts.limit(0)
    samples = [row.text.encode() for row in rows.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: their bytes serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _page_record(row: dict, date: str) -> bytes:
    payload = (row["payload"] or "").encode()
    headers = {
        "WARC-Record-ID": f"<urn:page:{quote(row['id'] or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or f"urn:page:{row['id'] or ''}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if row["first"] is None or row["first"] == row["id"]:
        return _record("response", headers, http + payload)
    headers |= {"WARC-Refers-To": f"<urn:page:{quote(row['first'])}>", "WARC-Profile": SAME_PAYLOAD}
    return _record("revisit", headers, http)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url",
                   payload: str = "html") -> None:
    """Write one record per row of `pages` to archives in `folder`, one archive per task.

    Of pages with equal payloads, the one with the smallest id is stored as a
    response; the others become revisits that refer to it. Rows that repeat
    that id are responses too; a null id never counts as the smallest, and
    pages that have equal payloads and no id at all are all responses. A null
    payload counts as empty, a null url as none. Other columns are ignored. An
    empty table gives a folder without records.
    """
    digest = F.sha1(F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8"))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"),
                        F.col(payload).alias("payload"), digest.alias("digest"))
    copies = (rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("copied"), F.col("first").cast("string").alias("first")))
    records = (rows.join(copies, F.col("digest") == F.col("copied"), "left")
               .select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", "first"))
    dictionary = build_dictionary(pages, payload)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, begun = zstandard.ZstdCompressor(level=3, dict_data=shared), False
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                frames = [compressor.compress(_page_record(row, date)) for row in batch.slice(start, 500).to_pylist()]
                if not begun:
                    about = _record("warcinfo", {"WARC-Record-ID": "<urn:archive>", "WARC-Date": date}, b"format: WARC 1.1\r\n")
                    head = [DICTIONARY_MARK + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
                    frames, begun = [*head, compressor.compress(about), *frames], True
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(folder))


def _records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    while line := stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def _row(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    response = headers["warc-type"] == "response"
    stated = int(head.lower().rpartition(b"content-length:")[2])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if response and (len(payload) != stated or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return {"record_id": headers["warc-record-id"], "record_type": headers["warc-type"],
            "refers_to": headers.get("warc-refers-to"), "url": headers["warc-target-uri"], "payload_bytes": stated,
            "payload_digest": digest, "payload": payload if response else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record of the archives in `folder`.

    Length and digest are those of the full payload; for a revisit, whose
    `payload` is null, as the record states them. A response whose payload
    does not fit its length or digest raises an error.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                content, shared = value.as_py(), None
                if content[:4] == DICTIONARY_MARK:
                    shared = zstandard.ZstdCompressionDict(content[8:8 + int.from_bytes(content[4:8], "little")])
                reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True)
                rows = []
                for headers, block in _records(io.BufferedReader(reader, 1 << 16)):
                    if headers["warc-type"] != "warcinfo":
                        rows.append(_row(headers, block))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    return files.select("content").mapInArrow(unpack, RECORD_SCHEMA)
