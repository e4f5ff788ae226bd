"""Token ids in seekable Zstandard files: one frame per document, found through a trailing seek table.

A file is a sequence of independent Zstandard frames, one for each document in ascending order
of id, followed by two skippable frames: the document ids, and the seek table of the Zstandard
seekable format with the sizes and the checksum (low half of XXH64) of every frame. Any
Zstandard program can unpack such a file; ``TokenFile`` reads single documents from it.
"""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from troupe.llm.common import join_stored, read, stored
from troupe.session import scratch_path

SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENT_IDS_MAGIC = 0x184D2A50
FOOTER = bytes([0x80]) + struct.pack("<I", 0x8F92EAB1)  # with checksums; the format's last bytes
ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
NO_ID = -(2**63)  # stands for a null document id
FILE_BYTES = 32 << 20
BATCH_BYTES = 32 << 20  # of text, encoded together
END_ID = 2


def word_encoder(tokenizer_json: str, end_id: int) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with a tokenizer that ignores white space and letter case, each distinct word once.

    Returns all ids and the place where each text ends; every text gets ``end_id`` at its end.
    A space between a letter and a single full stop or comma changes nothing for such a
    tokenizer, and makes for fewer distinct words.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.replace_substring(texts, "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(plain, "([A-Za-z])([.,]) ", r"\1 \2 "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        encoded = tokenizer.encode(distinct, is_pretokenized=True, add_special_tokens=False)
        ids = np.append(np.array(encoded.ids, dtype="<u4"), np.uint32(end_id))
        starts = np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(distinct) + 1))
        pieces = pa.LargeListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int64()), ids)
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        order = np.insert(coded.indices.to_numpy(), ends, len(distinct))  # the end id follows each text
        taken = pieces.take(pa.array(order))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]

    return encode


class FileBuilder:
    """Collects the frames of one file."""

    def __init__(self, width: int):
        self.width, self.frames, self.entries, self.ids, self.size = width, [], [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype(f"<u{self.width}").tobytes()
        self._frame(self.compressor.compress(raw), raw)
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def _frame(self, frame: bytes, raw: bytes) -> None:
        self.frames.append(frame)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.size += len(frame)

    def content(self) -> bytes:
        """The file, but for the constant ``FOOTER``."""
        listed = bytes([self.width]) + self.compressor.compress(np.array(self.ids, dtype="<i8").tobytes())
        self._frame(struct.pack("<II", DOCUMENT_IDS_MAGIC, len(listed)) + listed, b"")
        table = np.array(self.entries, dtype=ENTRY).tobytes() + struct.pack("<I", len(self.entries))
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(FOOTER)), table])


class TokenFile:
    """Reads documents from a file opened in binary mode, unpacking only those asked for."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-4 - len(FOOTER), io.SEEK_END)
        (frames,), footer = struct.unpack("<I", file.read(4)), file.read()
        if footer != FOOTER:
            raise ValueError("not a seekable token file")
        file.seek(-4 - len(FOOTER) - frames * ENTRY.itemsize, io.SEEK_END)
        self.entries = np.frombuffer(file.read(frames * ENTRY.itemsize), dtype=ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        file.seek(int(self.starts[-2]) + 8)
        self.width = file.read(1)[0]
        listed = file.read(int(self.entries["packed"][-1]) - 9)
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.unpacker.decompress(listed), dtype="<i8")

    def frame(self, at: int) -> np.ndarray:
        """The ids of the document at position ``at``, checked against its checksum."""
        self.file.seek(int(self.starts[at]))
        raw = self.unpacker.decompress(self.file.read(int(self.entries["packed"][at])))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.entries["checksum"][at]:
            raise ValueError(f"damaged frame {at}")
        return np.frombuffer(raw, dtype=f"<u{self.width}")

    def read(self, doc_id: int | None) -> np.ndarray:
        """The ids of one document; of repeated ids the first."""
        wanted = NO_ID if doc_id is None else doc_id
        at = int(np.searchsorted(self.doc_ids, wanted))
        if at == len(self.doc_ids) or self.doc_ids[at] != wanted:
            raise KeyError(doc_id)
        return self.frame(at)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode ``docs`` and write them to a new folder ``path``, in ascending order of id over all files.

    Each text is encoded whole and followed by ``end_id``; a null text is an empty one. Null ids
    come first. Spark writes the files, so ``path`` can be on any storage it knows, and a repeated
    task leaves no second copy. The tokenizer must ignore white space and letter case.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, built = word_encoder(tokenizer, end_id), None

        def finished(held: list[pa.RecordBatch], built: FileBuilder | None) -> Iterator[FileBuilder]:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, ends = encode(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()))
            for key, start, end in zip(table["id"].to_pylist(), np.concatenate([[0], ends[:-1]]), ends, strict=True):
                built = built or FileBuilder(width)
                built.add(key, ids[start:end])
                if built.size >= FILE_BYTES:
                    yield built
                    built = None
            yield built

        def written(built: FileBuilder) -> pa.RecordBatch:
            return pa.record_batch([pa.array([built.content()], pa.binary())], names=["content"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BATCH_BYTES:
                *full, built = finished(held, built)
                yield from map(written, full)
                held, size = [], 0
        if held:
            *full, built = finished(held, built)
            yield from map(written, full)
        if built:
            yield written(built)

    from tokenizers import Tokenizer

    width = 2 if max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size() - 1) < 1 << 16 else 4
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, "content binary")
    # The text writer ends each row with a separator. One row a file and the format's footer as separator give whole files.
    options = {"maxRecordsPerFile": 1, "encoding": "ISO-8859-1", "lineSep": FOOTER.decode("latin-1"), "compression": "none"}
    files.select(F.col("content").cast("string")).write.options(**options).text(path)


def measure_token_files(spark: SparkSession, path: str, measures: dict[str, Callable[[np.ndarray], int]]) -> DataFrame:
    """One row per document of the files in ``path``: ``file``, ``place`` in it, ``doc_id`` and the measures of its ids.

    Each measure turns the ids of a document into a whole number. Every frame is unpacked and checked.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                found = [[measure(ids) for measure in measures.values()] for ids in map(file.frame, range(len(file.doc_ids)))]
                ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                numbers = np.array(found, dtype=np.int64).reshape(len(found), len(measures))
                columns = [pa.array([name] * len(ids)), pa.array(np.arange(len(ids))), ids, *map(pa.array, numbers.T)]
                yield pa.record_batch(columns, names=["file", "place", "doc_id", *measures])

    schema = ", ".join(["file string", "place long", "doc_id long", *(f"{name} long" for name in measures)])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """``documents`` of ``measure_token_files`` with ``start``: the number of ids in all documents before.

    Sums run within each file and, apart from that, over one row for each file.
    """
    files = documents.groupBy("file").agg(F.min_by("doc_id", "place").alias("_first"), F.sum("n_tokens").alias("_total"))
    before = Window.orderBy(F.asc_nulls_first("_first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inner = documents.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    placed = join_stored(inner, stored(files, "files"), ["file"], "inner")
    return placed.withColumn("start", F.col("start") + F.col("_before")).drop("_before")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, and list from these where each document starts, its length and CRC-32."""
    path = scratch_path(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    measures = {"n_tokens": len, "ids_crc32": lambda ids: zlib.crc32(ids.astype("<u4").tobytes())}
    documents = with_starts(stored(measure_token_files(spark, path, measures), "token-index"))
    return documents.select("doc_id", "start", "n_tokens", "ids_crc32")
