"""Web archives (WARC 1.1) with a two-level capture index.

Records are gzip members, so each can be read alone by its offset. The index
sorts all captures by reversed host and path into compressed blocks; a sparse
directory holds the first and last key of each block. A lookup searches the
directory, then one block, and reads only the bytes of the record.

Archives live below the cluster's shared checkpoint folder. Executors open
them with PyArrow's file systems, which know local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged
from lakeloom.session import checkpoint_root, new_run_id
from lakeloom.tables import load

# Smallest payload, in bytes, that is stored once and revisited by its copies.
REVISIT_BYTES = 100
# Captures in one compressed block of the index.
BLOCK_CAPTURES = 3000
# Compressed archive bytes that one task reads, roughly.
TASK_BYTES = 4_000_000
# Payload bytes that a reading task hands on at a time.
READ_BYTES = 4_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURE = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then the rest, so that captures of one site are neighbours."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # such as an unfinished IPv6 address
        return (url or "").strip()
    port = parts.netloc.rpartition("@")[2].rpartition("]")[2].partition(":")[2]
    return f"{host}{':' + port if port else ''}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def record_bytes(page: dict, date: str) -> bytes:
    """One archive record as a gzip member. A revisit carries no payload, only where to find it."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEADER if revisit else HTTP_HEADER + page["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~") if page["url"] else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "X-Payload-Length": str(page["n_bytes"]),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of one gzip member."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def with_revisits(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Payload, digest and, for copies of a payload, the page that holds it (the smallest id)."""
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("n_bytes"))
    long_ones = staged(rows.where(F.col("n_bytes") >= REVISIT_BYTES).select("page_id", "digest"), "payload-digests")
    first = long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = long_ones.join(staged(first, "first-payloads"), "digest").where("page_id > first")
    copies = staged(copies.select("page_id", F.col("first").alias("refers_to")).distinct(), "revisits")
    return rows.join(copies, "page_id", "left")


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record per row of ``pages``; returns the captures (see ``CAPTURE``).

    The payload is the page in UTF-8, empty for a null. Of pages with equal
    payloads of at least ``REVISIT_BYTES`` bytes the smallest id is a response and the
    others are revisits. Repeated rows get a record each; null ids and urls
    are kept. Each task attempt writes an archive of its own, and only those
    of successful attempts are listed, so retries leave no double records.
    """
    spark = pages.sparkSession
    root = f"{checkpoint_root(spark).rstrip('/')}/archives-{new_run_id()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder)
        name, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                rows = []
                for at in range(batch.num_rows):
                    (page,) = batch.slice(at, 1).to_pylist()
                    member = record_bytes(page, date)
                    out.write(member)
                    rows.append({"url_key": url_key(page["url"]), "page_id": page["page_id"], "file": name, "offset": offset, "length": len(member)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return staged(with_revisits(pages, id_col, url_col, html_col).mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Sort captures into compressed blocks; returns the directory: first_key, last_key, file, offset, length."""
    root = f"{checkpoint_root(captures.sparkSession).rstrip('/')}/capture-index-{new_run_id()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder)
        name, offset, held, found = f"{folder}/{uuid.uuid4().hex}.idx", 0, [], []
        with store.open_output_stream(name, compression=None) as out:

            def close(rows: list[dict]) -> int:
                block = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode(), 6)
                out.write(block)
                found.append((rows[0]["url_key"], rows[-1]["url_key"], name, offset, len(block)))
                return len(block)

            for batch in batches:
                held += batch.to_pylist()
                while len(held) >= block_captures:
                    offset += close(held[:block_captures])
                    held = held[block_captures:]
            if held:
                close(held)
        columns = zip(*found, strict=True) if found else [[]] * 5
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        names = ["first_key", "last_key", "file", "offset", "length"]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)

    order = ["url_key", "page_id", "file", "offset"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(blocks.mapInArrow(run, "first_key string, last_key string, file string, offset long, length long"), "index-directory")


def _captures_of(directory: DataFrame, keys: list[str] | None) -> DataFrame:
    """Captures in the blocks of ``directory``: all, or those of ``keys`` by binary search."""
    wanted = None if keys is None else sorted(set(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                asked = None
                if wanted is not None:
                    asked = wanted[bisect.bisect_left(wanted, block["first_key"]) : bisect.bisect_right(wanted, block["last_key"])]
                    if not asked:
                        continue
                store, path = fs.FileSystem.from_uri(block["file"])
                with store.open_input_file(path) as source:
                    lines = [json.loads(x) for x in zlib.decompress(source.read_at(block["length"], block["offset"])).split(b"\n")]
                if asked is not None:
                    key_of = lambda line: line[0]
                    spans = [(bisect.bisect_left(lines, k, key=key_of), bisect.bisect_right(lines, k, key=key_of)) for k in asked]
                    lines = [line for a, b in spans for line in lines[a:b]]
                columns = zip(*lines, strict=True) if lines else [[]] * 5
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=["url_key", "page_id", "file", "offset", "length"])

    return directory.mapInArrow(run, CAPTURE)


def all_captures(directory: DataFrame) -> DataFrame:
    """Every capture that the index holds."""
    return _captures_of(directory, None)


def find_captures(directory: DataFrame, urls: list[str]) -> DataFrame:
    """Captures of the given URLs. Only blocks whose key range holds one are read."""
    return _captures_of(directory, [url_key(u) for u in urls])


def read_records(captures: DataFrame) -> DataFrame:
    """(page_id, url, record_type, payload_bytes, payload_digest, refers_to, html) read from the archives by byte range.

    Size and digest describe the full payload, also for revisits, whose html is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: None if urn in (None, "<urn:page:None>") else int(urn.strip("<>").rpartition(":")[2])
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
        as_batch = lambda rows: pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        name, source, held, weight = None, None, [], 0
        for batch in batches:
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    if source is not None:
                        source.close()
                    name = capture["file"]
                    store, path = fs.FileSystem.from_uri(name)
                    source = store.open_input_file(path)
                head, payload = parse_record(source.read_at(capture["length"], capture["offset"]))
                revisit = head["WARC-Type"] == "revisit"
                digest = head["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                size = int(head["X-Payload-Length"]) if revisit else len(payload)
                html = None if revisit else payload.decode()
                refers_to = number(head.get("WARC-Refers-To"))
                held.append((number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], size, digest, refers_to, html))
                weight += len(payload) + 1000
                if weight > READ_BYTES:
                    yield as_batch(held)
                    held, weight = [], 0
        if held:
            yield as_batch(held)

    # Small archives are much work for few bytes, so the number of tasks follows the archives, not the captures.
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    order = captures.repartition(tasks, "file").sortWithinPartitions("file", "offset")
    columns = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
    return order.mapInArrow(run, columns)


def pages_archived_and_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and describe each record as read back through the index."""
    directory = write_index(write_archives(load(spark, tables_dir, "pages")))
    records = read_records(all_captures(directory))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


PAGES_ARCHIVED_AND_READ_BACK_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), numbered AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND first < page_id THEN first END AS refers_to
FROM numbered
"""
