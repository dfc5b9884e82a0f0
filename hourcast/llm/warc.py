"""Web archives (WARC) with a two-level capture index.

Every record is a gzip member of its own, as WARC 1.1 (ISO 28500) asks.  The capture index sorts the records'
reversed-host url keys (``com,example,www)/path``) into compressed blocks; a sparse
directory holds the first key of each block.  A url is found by binary search in
the directory, then in one block, and its record is read as a range of one
archive file.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.text import join_groups, stored
from hourcast.session import ship_package

#: A gzip member without content; the text writer puts it between records, where it changes nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Least number of captures in a compressed block, and about the most blocks: larger indexes get larger blocks.
BLOCK_ROWS, MAX_BLOCKS = 1000, 100_000

#: Size at which an archive file is full.
FILE_BYTES = 32 << 20

#: What a revisit record says of itself: it repeats the payload of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "key string, page_id long, file string, offset long, length long"


def target_uri(url: str | None) -> str:
    """The url as a record names it: without spaces and control characters, and ``about:blank`` if null or empty."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"


def url_key(url: str | None) -> str:
    """The record's url without its scheme, host labels reversed, in lower case up to the path."""
    uri = target_uri(url)
    host, slash, path = uri.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path if host else uri


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "none" else int(number)


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, sha1: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One compressed record of an HTTP response; a revisit has its header only and names the page it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": page_name(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def header(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The header fields of an uncompressed record, those of its HTTP response, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, header(http), payload


def members(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each record in an archive file."""
    start = 0
    while start < len(archive):
        one, parts, at = zlib.decompressobj(31), [], start
        while not one.eof:
            piece = archive[at : at + (1 << 16)]
            if not piece:
                raise ValueError(f"the archive ends within the record at {start}")
            parts.append(one.decompress(piece))
            at += len(piece)
        end = at - len(one.unused_data)
        if any(parts):
            yield start, end - start, b"".join(parts)
        start = end


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES, date: str | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to gzip files under ``path``/archives.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id holds the payload and the others are revisits of
    it.  A null html is an empty payload.  Rows that repeat that page_id with
    the same payload are responses too; null ids are revisits if any id exists.
    A file is closed by the record that brings it to ``file_bytes``.  ``date`` is
    when the pages were captured (UTC, as 2024-01-31T00:00:00Z), now if not given.
    """
    ship_package(pages.sparkSession)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    digests = stored(rows.select("sha1", "page_id"), f"{path}/digests")
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    linked = join_groups(rows, first, "sha1", "copies", digests.count())
    refers = F.when((F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # Ids travel as text: a null among numbers would turn them into floating point.
    written = linked.withColumn("refers", refers).select(
        F.col("page_id").cast("string"), "url", F.when(F.col("refers").isNull(), F.col("payload")).alias("payload"), "sha1", "size", F.col("refers").cast("string")
    )

    def pack(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        whole = lambda number: None if number is None else int(number)
        file, size = [], 0
        for batch in batches:
            for page, url, payload, sha1, length, refers in batch.itertuples(index=False):
                file.append(record_bytes(whole(page), url, payload, sha1, length, whole(refers), date))
                size += len(file[-1])
                if size >= file_bytes:
                    yield pd.DataFrame({"value": [b"".join(file)]})
                    file, size = [], 0
        if file:
            yield pd.DataFrame({"value": [b"".join(file)]})

    # Each packed value is one line and one file; the text writer adds bytes as they are.
    written.mapInPandas(pack, "value binary").select(F.col("value").cast("string")).write.options(
        lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=1
    ).text(f"{path}/archives")


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, content) of the archive files; each has a bounded size."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/archives")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def index_captures(spark: SparkSession, path: str) -> None:
    """Build the capture index of the archives: sorted compressed blocks and the directory of their first keys."""
    ship_package(spark)

    def captures(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                rows = []
                for offset, length, data in members(content):
                    fields, _, _ = parse_record(data)
                    rows.append((url_key(fields["WARC-Target-URI"]), page_of(fields["WARC-Record-ID"]), file, offset, length))
                frame = pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])
                yield frame.astype({"page_id": "Int64"})

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) > block_rows:
                yield block(rest[:block_rows])
                rest = rest[block_rows:]
        if rest is not None and len(rest):
            yield block(rest)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        lines = [json.dumps([k, None if i is pd.NA or i != i else int(i), f, int(o), int(n)]) for k, i, f, o, n in rows.itertuples(index=False)]
        return pd.DataFrame({"first_key": [rows["key"].iloc[0]], "last_key": [rows["key"].iloc[-1]], "data": [zlib.compress("\n".join(lines).encode())]})

    found = stored(archive_files(spark, path).mapInPandas(captures, CAPTURE), f"{path}/captures")
    block_rows = max(BLOCK_ROWS, found.count() // MAX_BLOCKS)
    order = ["key", "file", "offset"]
    ordered = found.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(blocks, "first_key string, last_key string, data binary").write.parquet(f"{path}/blocks")
    places = spark.read.parquet(f"{path}/blocks").select(
        "first_key", "last_key", F.col("_metadata.file_name").alias("block_file"), F.col("_metadata.row_index").alias("block_row")
    )
    places.write.parquet(f"{path}/directory")


def search_block(data: bytes, keys: list[str]) -> list[list]:
    """The captures of the given keys in a block, each found by binary search."""
    captures = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
    sorted_keys = [c[0] for c in captures]
    found = []
    for key in keys:
        found += captures[bisect.bisect_left(sorted_keys, key) : bisect.bisect_right(sorted_keys, key)]
    return found


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """All captures (key, page_id, file, offset, length) of the distinct urls in column url.

    Each partition of urls is held against the directory by binary search, so a
    block is opened only for keys that it may hold.
    """
    spark = urls.sparkSession
    ship_package(spark)

    @F.pandas_udf("string")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series([url_key(u) for u in values], dtype="object")

    # At most MAX_BLOCKS rows, and one more for each partition the index was written from.
    directory = spark.read.parquet(f"{path}/directory").orderBy("first_key", "last_key", "block_file", "block_row").toPandas()
    first, last = directory["first_key"].tolist(), directory["last_key"].tolist()
    blocks = list(zip(directory["block_file"], directory["block_row"].astype(int), strict=True))

    def to_blocks(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, *blocks[b])
                for key in batch["key"]
                for b in range(bisect.bisect_left(last, key), bisect.bisect_right(first, key))
            ]
            yield pd.DataFrame(rows, columns=["key", "block_file", "block_row"])

    wanted = urls.select(keys_of("url").alias("key")).distinct().mapInPandas(to_blocks, "key string, block_file string, block_row long")
    wanted = wanted.groupBy("block_file", "block_row").agg(F.collect_list("key").alias("keys"))
    held = spark.read.parquet(f"{path}/blocks").select(
        F.col("_metadata.file_name").alias("held_file"), F.col("_metadata.row_index").alias("held_row"), "data"
    )
    opened = held.join(wanted, (F.col("held_file") == F.col("block_file")) & (F.col("held_row") == F.col("block_row")))

    def search(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for data, keys in zip(batch["data"], batch["keys"], strict=True):
                frame = pd.DataFrame(search_block(data, list(keys)), columns=["key", "page_id", "file", "offset", "length"])
                yield frame.astype({"page_id": "Int64"})

    return opened.select("data", "keys").mapInPandas(search, CAPTURE)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """(page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload) of captures.

    Each record is read as its range of bytes.  The tasks open the files
    themselves, so the storage must be one that Arrow knows (local or mounted
    folders, HDFS, S3, Google or Azure storage).
    """
    ship_package(captures.sparkSession)
    folder = re.sub("^file:/+", "/", f"{path}/archives")
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]

    def read(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for wanted, offset, length in batch[start : start + 500].itertuples(index=False):
                    if wanted != name:
                        name, file = wanted, storage.open_input_file(f"{root}/{wanted}")
                    fields, http, payload = parse_record(zlib.decompress(file.read_at(length, offset), 31))
                    refers = fields.get("WARC-Refers-To")
                    rows.append((
                        page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                        fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]),
                        None if refers is None else page_of(refers), payload,
                    ))
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    # Neighbouring ranges of a file are read by one task, in order.
    near = captures.repartition("file", F.floor(F.col("offset") / (8 << 20))).sortWithinPartitions("file", "offset")
    return near.select("file", "offset", "length").mapInPandas(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )
