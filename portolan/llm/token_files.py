"""Token ids in compressed files from which single documents can be read.

A file holds one independent zstandard frame per document (its ids as little-endian
uint32), followed by a seek table in a skippable frame: the compressed and the
original size of every frame and the low 32 bits of the XXH64 checksum of its
content.  This is the layout of the public seekable zstandard format, so other
tools can read the files.  An index table says which frame of which file holds a
document; it lists only files of tasks that succeeded.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.chunks import library_encoder, slices
from portolan.session import join_path

FRAMES_PER_BATCH = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
STORES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "gcs", "abfs", "abfss")
INDEX = "doc_id long, part int, file string, frame long, start long, n_tokens long"


def arrow_uri(uri: str) -> str:
    """The URI under which Arrow knows a folder that Hadoop writes as `file:/...` or `s3a://...`.

    Raises ValueError for stores that Arrow cannot open.
    """
    known = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", uri))
    scheme = re.match(r"(\w+)://", known)
    if scheme and scheme[1] not in STORES:
        raise ValueError(f"token files can't be kept in {uri}: use one of {', '.join(STORES)} or a plain path")
    return known


def open_folder(uri: str):
    """(file system, path) of a folder URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(uri))


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The trailing frame for (compressed size, original size, checksum) of each frame."""
    body = b"".join(struct.pack("<III", *e) for e in entries) + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class FrameReader:
    """Reads single frames of an open file; only the seek table is read beforehand."""

    def __init__(self, file):
        import zstandard

        self.file, self.zstd = file, zstandard.ZstdDecompressor()
        size = file.size()
        file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        file.seek(size - 9 - 12 * count)
        self.entries = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.entries[:, 0])])

    def read(self, frame: int) -> bytes:
        import xxhash

        self.file.seek(int(self.begins[frame]))
        packed, original, checksum = self.entries[frame].tolist()
        data = self.zstd.decompress(self.file.read(packed), max_output_size=original)
        if len(data) != original or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} does not match its checksum")
        return data


def write_token_files(documents: DataFrame, vocabulary: str, end_id: int, directory: str) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order below `directory`, a new
    folder that all executors reach, and return the index.

    Files hold consecutive ranges of doc_id.  `vocabulary` is the JSON text of a tokenizer of
    the `tokenizers` library; `end_id` follows each document's ids.  Index columns: doc_id,
    part and file, frame, start (ids before the document in its file) and n_tokens.  A null
    or empty text is its end id alone; rows with equal or null doc_id are kept each; an empty
    table gives an empty index.
    """
    files = join_path(directory, "files")
    arrow_uri(files)  # fails here, before any work, where Arrow has no such store

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        store, root = open_folder(files)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.zst"
        encoder, zstd = library_encoder(vocabulary), zstandard.ZstdCompressor(level=3)
        entries, start, out = [], 0, None
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                ids, begins = encoder.encode(texts)
                first, sizes = len(entries), np.diff(begins) + 1
                for a, b in zip(begins.tolist(), begins[1:].tolist()):
                    data = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    frame = zstd.compress(data)
                    out.write(frame)
                    entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array([part] * n, pa.int32()), pa.array([name] * n),
                     pa.array(np.arange(first, first + n)), pa.array(starts), pa.array(sizes)],
                    [c.split()[0] for c in INDEX.split(", ")],
                )
        if out is not None:
            out.write(seek_table(entries))
            out.close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = join_path(directory, "index")
    ordered.mapInArrow(write, INDEX).write.parquet(index)
    return documents.sparkSession.read.schema(INDEX).parquet(index)


def read_token_files(spark: SparkSession, directory: str, index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents that `index` lists, all or a selection.

    start is the number of ids of all documents before it, over all files.  Only the frames
    asked for are read and decompressed; a damaged one fails the job.
    """
    files = join_path(directory, "files")
    whole = spark.read.schema(INDEX).parquet(join_path(directory, "index"))
    totals = whole.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(F.col("file").alias("_file"), F.coalesce(before, F.lit(0)).alias("_before"))
    wanted = index.join(totals, F.col("file") == F.col("_file")).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "file", "frame"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(files)
        name, reader = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, FRAMES_PER_BATCH):
                part = batch.slice(at, FRAMES_PER_BATCH)
                frames = []
                for file, frame in zip(part.column(3).to_pylist(), part.column(4).to_pylist()):
                    if file != name:
                        name, reader = file, FrameReader(store.open_input_file(f"{root}/{file}"))
                    frames.append(reader.read(frame))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(frames, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return wanted.sortWithinPartitions("file", "frame").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
