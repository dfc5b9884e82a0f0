"""Token ids of texts as Parquet files with a list column.

Files hold the documents in ascending order of id.  Token ids, document ids and
counts are delta-encoded or, on request, dictionary-encoded; row groups and pages
have set sizes, and Parquet's page indexes let a reader take single documents, or
only the counts, without decoding other tokens.  A small table beside the files
has the ids before each file, so no reader needs to add up the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import ship_package

# White space, letters and digits among the characters up to U+024F (Latin scripts).
_SPACE, _LETTER, _DIGIT = r"\t-\r \x85\xa0", r"A-Za-zªµºÀ-ÖØ-öø-ɏ", r"0-9²³¹¼-¾"
#: Where byte-level tokenizers split such a text; its parts are encoded one by one.
LATIN_PARTS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
BEYOND_LATIN = re.compile(r"[^\x00-\u024F]")
#: In any other text, they split at least at a space between two visible characters.
PARTS = re.compile(r"(?<=\S)(?= \S)")
# Byte-level vocabularies write each byte as one letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_letters(part: str) -> str:
    """A part of a text as a byte-level vocabulary writes it."""
    if part.isascii() and part.isprintable():
        return part.replace(" ", BYTE_LETTERS[0x20])
    return part.encode().decode("latin-1").translate(BYTE_LETTERS)


#: Parts kept with their ids by each worker (about 200 bytes each), and the longest part kept.
CACHED_PARTS, CACHED_CHARS = 500_000, 48
#: Characters of text encoded at a time; a longer text is encoded by itself.
SLICE_CHARS = 500_000


class KnownParts(dict):
    """The ids of parts as bytes; a part is encoded when it is first asked for, and kept unless it is long."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self.encode(part)).tobytes()
        if len(part) <= CACHED_CHARS:
            self[part] = ids
        return ids


class PartEncoder:
    """Encodes texts with a tokenizer, remembering the ids of frequent parts.

    Parts are used only where they can't change the result: with a byte-level
    pre-tokenizer that splits by its own pattern and no normalizer.  Other
    tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.in_parts = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        tokenize = self.tokenizer.model.tokenize
        self.single = KnownParts(lambda part: [t.id for t in tokenize(byte_letters(part))])
        self.other = KnownParts(lambda part: self.tokenizer.encode(part, add_special_tokens=False).ids)

    def parts(self, text: str) -> tuple[list[str], bool]:
        """The parts of a text, and whether the tokenizer's own splitting would leave each of them whole."""
        if not self.in_parts or any(token in text for token in self.added):
            return [text], False
        return (PARTS.split(text), False) if BEYOND_LATIN.search(text) else (LATIN_PARTS.findall(text), True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out = []
        for text in texts:
            parts, whole = self.parts(text)
            known = self.single if whole else self.other
            if len(known) > CACHED_PARTS:
                known.clear()
            out.append(b"".join(map(known.__getitem__, parts)))
        return out


_ENCODERS: dict[int, PartEncoder] = {}


def token_lists(tokenizer_json: str, end_id: int) -> Callable:
    """A function from batches of (doc_id, text) to batches of (doc_id, n_tokens, tokens), with ``end_id`` at each end."""

    def slices(batch: pa.RecordBatch) -> Iterable[tuple[int, int]]:
        start = chars = 0
        for i, n in enumerate(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()):
            if chars and chars + n > SLICE_CHARS:
                yield start, i
                start, chars = i, 0
            chars += n + 1
        yield start, batch.num_rows

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(tokenizer_json)
        if key not in _ENCODERS:
            _ENCODERS[key] = PartEncoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start, stop in slices(batch):
                part = batch.slice(start, stop - start)
                ids = [i + end for i in _ENCODERS[key].encode([t or "" for t in part.column(1).to_pylist()])]
                counts = np.array([len(i) // 4 for i in ids], np.int32)
                at = pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32())
                values = pa.Array.from_buffers(pa.int32(), int(counts.sum()), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(at, values)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), lists], ["doc_id", "n_tokens", "tokens"])

    return encode


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    dictionary: bool = False,
    row_group_mb: int = 32,
    page_rows: int = 1000,
) -> None:
    """Encode the texts of ``docs`` and write (doc_id, n_tokens, tokens) to ``path``/tokens, ordered by doc_id.

    ``path``/files gets each file's number of ids and the ids before it.  A null
    or empty text has only the end id.  Rows of one id are ordered by text, and
    null ids come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encode = token_lists(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = dict(docs.dtypes)["doc_id"]
    ordered.mapInArrow(encode, f"doc_id {kind}, n_tokens int, tokens array<int>").write.options(**{
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": str(dictionary).lower(),
        "parquet.block.size": str(row_group_mb << 20),
        "parquet.page.row.count.limit": str(page_rows),
    }).parquet(f"{path}/tokens")
    files = spark.read.parquet(f"{path}/tokens").groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("ids"))
    # One row a file; file names sort as the partitions they were written from.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files.select("file", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, file, row, tokens) from written files, without a shuffle.

    Columns that are not used are not read: without tokens, only ids and counts are.
    """
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    return spark.read.parquet(f"{path}/tokens").select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), *place, "tokens")


def add_starts(rows: DataFrame, path: str) -> DataFrame:
    """Add start, the ids of all documents before, to rows read by ``read_tokens``.

    This sorts each file's rows, so take only the columns that are needed.
    """
    files = rows.sparkSession.read.parquet(f"{path}/files").select(F.col("file").alias("of"), F.col("start").alias("file_start"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    started = before.join(files, F.col("file") == F.col("of")).withColumn("start", F.col("file_start") + F.col("before"))
    return started.select(*rows.columns, "start")


def checksums(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Replace the last column, lists of ids, by the CRC-32 of the ids as little-endian 32-bit integers."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
        names = [*batch.schema.names[:-1], "ids_crc32"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], names)
