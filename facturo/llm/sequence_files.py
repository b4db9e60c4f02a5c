"""Token ids of a corpus as Arrow files of equal-length sequences.

The ids of all documents, in order of ``doc_id``, form one long stream. Each
task writes its part of it as one Arrow file: a stream of record batches,
followed by a footer that says where each batch starts. A row is one sequence:

* ``ids``: a fixed-size list of token ids, in 16 bits where the vocabulary
  allows it;
* ``mask``: as many bits, set where the next id belongs to the same document. A
  model that predicts each next id skips the others: the last id of a document
  and the padding, which only the end of a file has.

All batches but a file's last hold the same number of sequences, and their
buffers are not compressed. So the place of any id follows from its number,
and a reader that maps the file into memory gets sequences and masks without
copying them (``sequence_batch``).

An index in Parquet, one row per document, says where each document lies. A
task that is run again writes a file of its own, and the index names the file
of the run that counted.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facturo.llm.byte_ids import byte_ids

# Sequences in each batch of a file.
BATCH_SEQUENCES = 256
# Documents whose ids leave a worker at once.
HANDED_ROWS = 500


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of ``path``, which may be a plain path or a URI, and the path on it."""
    files, inside = FileSystem.from_uri(re.sub(r"\Afile:/+", "file:///", path))
    return (LocalFileSystem(use_mmap=True), inside) if isinstance(files, LocalFileSystem) else (files, inside)


class SequenceFile:
    """An Arrow file of sequences that ids are appended to."""

    def __init__(self, path: str, length: int, id_type: str):
        if length % 8:
            raise ValueError("the length of a sequence must be a multiple of 8")
        files, inside = file_system(path)
        if files.get_file_info(os.path.dirname(inside)).type == FileType.NotFound:
            files.create_dir(os.path.dirname(inside))
        self.length = length
        self.id_type = np.dtype(id_type)
        self.size = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows = 0
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(self.id_type), length), "mask": pa.list_(pa.bool_(), length),
        })
        self.sink = files.open_output_stream(inside)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: np.ndarray) -> int:
        """Add one document's ids; returns how many ids the file held before."""
        start = self.size
        mask = np.ones(len(ids), bool)
        mask[-1:] = False
        self.waiting.append((ids.astype(self.id_type), mask))
        self.size += len(ids)
        self.rows += len(ids)
        if self.rows >= BATCH_SEQUENCES * self.length:
            self.write_batches()
        return start

    def write_batches(self, end: bool = False) -> None:
        """Write the waiting ids in full batches, at the ``end`` also what is left of them."""
        ids, mask = (np.concatenate(parts) for parts in zip(*self.waiting))
        each = BATCH_SEQUENCES * self.length
        if end:
            padding = -len(ids) % self.length
            ids, mask = np.pad(ids, (0, padding)), np.pad(mask, (0, padding))
        written = len(ids) if end else len(ids) // each * each
        for at in range(0, written, each):
            columns = [pa.array(values[at : at + each]) for values in (ids[:written], mask[:written])]
            lists = [pa.FixedSizeListArray.from_arrays(values, self.length) for values in columns]
            self.writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting = [(ids[written:].copy(), mask[written:].copy())]
        self.rows = len(ids) - written

    def close(self) -> None:
        if self.rows:
            self.write_batches(end=True)
        self.writer.close()
        self.sink.close()


def sequence_batch(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and masks of batch ``number``, one row per sequence, as views of the file's own bytes.

    A byte of a mask holds 8 bits, lowest first: ``np.unpackbits(mask, axis=1, bitorder="little")``.
    """
    batch = reader.get_batch(number)
    length = batch.schema.field("ids").type.list_size
    ids, mask = (column.flatten() for column in batch.columns)
    bits = np.frombuffer(mask.buffers()[1], np.uint8, len(mask) // 8)
    return ids.to_numpy().reshape(-1, length), bits.reshape(-1, length // 8)


def write_sequences(
    documents: DataFrame, vocabulary: str, root: str, length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Write the ids of all documents below ``root``; returns the index: ``doc_id, start, n_tokens, part, path, place``.

    ``vocabulary`` is a byte-level tokenizer file. Each document's ids are
    followed by ``end_id``. ``start`` counts the ids of all documents before it,
    ``place`` those before it in its own file. A null text counts as empty and
    has ``end_id`` only. Documents without ``doc_id`` come first; those that
    share one follow each other, in no fixed order. Other columns are ignored.
    ``root`` must be a new folder that every node can write to.
    """
    rows = documents.select("doc_id", "text")
    columns = ["doc_id", "part", "path", "place", "n_tokens"]
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, part int, path string, place long, n_tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens = TaskContext.get().partitionId(), byte_ids(vocabulary)
        path = os.path.join(root, "sequences", f"part-{part:05d}-{uuid.uuid4().hex}.arrow")
        file = None
        for batch in batches:
            for at in range(0, batch.num_rows, HANDED_ROWS):
                doc_id, texts = batch.slice(at, HANDED_ROWS).columns
                if file is None:
                    file = SequenceFile(path, length, "<u2" if tokens.largest < 1 << 16 else "<u4")
                places, counts = [], []
                for text in texts.to_pylist():
                    ids = tokens.encode(text or "")
                    places.append(file.append(np.append(ids, np.uint32(end_id))))
                    counts.append(len(ids) + 1)
                yield pa.RecordBatch.from_arrays([
                    doc_id, pa.array([part] * len(counts), pa.int32()), pa.array([path] * len(counts)),
                    pa.array(places, pa.int64()), pa.array(counts, pa.int64()),
                ], columns)
        if file is not None:
            file.close()

    index = os.path.join(root, "index")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, schema).write.parquet(index)
    return read_index(rows.sparkSession.read.parquet(index))


def read_index(stored: DataFrame) -> DataFrame:
    """The stored index with each document's ``start`` in the whole corpus."""
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, however many documents there are.
    offsets = F.broadcast(sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    return stored.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "part", "path", "place"
    )


class IdReader:
    """Reads stretches of ids from one file after another."""

    def __init__(self):
        self.path = self.number = None

    def read(self, path: str, place: int, count: int) -> bytes:
        """``count`` ids from ``place`` on, as little-endian 32-bit integers."""
        if path != self.path:
            files, inside = file_system(path)
            self.reader, self.path, self.number = pa.ipc.open_file(files.open_input_file(inside)), path, None
        parts = []
        each = BATCH_SEQUENCES * self.reader.schema.field("ids").type.list_size
        for number in range(place // each, (place + count - 1) // each + 1):
            if number != self.number:
                self.ids, self.number = sequence_batch(self.reader, number)[0].ravel(), number
            first = number * each
            parts.append(self.ids[max(0, place - first) : place + count - first].astype("<u4").tobytes())
        return b"".join(parts)


def read_documents(index: DataFrame) -> DataFrame:
    """The ids of every document of the ``index``, read from the files: ``doc_id, start, n_tokens, ids``.

    ``ids`` holds little-endian 32-bit integers. Any part of an index will do.
    """
    rows = index.select("doc_id", "start", "n_tokens", "path", "place")
    schema = StructType(rows.schema.fields[:3]).add("ids", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IdReader()
        for batch in batches:
            for at in range(0, batch.num_rows, HANDED_ROWS):
                some = batch.slice(at, HANDED_ROWS)
                places = zip(*(some.column(name).to_pylist() for name in ("path", "place", "n_tokens")))
                ids = pa.array([reader.read(*place) for place in places], pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns[:3], ids], schema.names)

    return rows.mapInArrow(read, schema)
