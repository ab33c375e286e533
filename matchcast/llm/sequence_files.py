"""Token ids in Arrow files of equal-length sequences, open to random access.

A data file is one Arrow IPC file.  Its batches hold two fixed-size lists for
each sequence: ``ids`` and ``mask`` (false where the last sequence is padded).
Every batch but the last has the same number of sequences, so the place of any
id follows from its position, and a memory-mapped file gives it without a copy.
A second file beside it, ``*.documents.arrow``, has each document's id, first
position and number of ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.token_encoding import encode_column, encoder
from matchcast.session import cut_lineage

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
DOCUMENTS = ".documents.arrow"
_DOCUMENT_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes one data file and its document list; use as a context manager."""

    def __init__(self, path: str, vocabulary_size: int, length: int = SEQUENCE_LENGTH):
        self.fs, self.path = pa.fs.FileSystem.from_uri(path)
        self.length = length
        self.dtype = np.uint16 if vocabulary_size <= 1 << 16 else np.uint32
        kind = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_documents = 0
        self.documents: list[tuple[int | None, int, int]] = []

    def __enter__(self) -> SequenceWriter:
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.streams = [self.fs.open_output_stream(self.path), self.fs.open_output_stream(self.path + DOCUMENTS)]
        self.data = pa.ipc.new_file(self.streams[0], self.schema)
        self.index = pa.ipc.new_file(self.streams[1], _DOCUMENT_FIELDS)
        return self

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, self.n_ids, len(ids)))
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.n_documents += 1
        full = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= full:
            ids = np.concatenate(self.waiting)
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at : at + full])
            self.waiting = [ids[len(ids) - len(ids) % full :]]
            self.n_waiting = len(self.waiting[0])
        if len(self.documents) >= 10_000:
            self._write_documents()

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(ids)] = ids
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
            for values in (padded, np.arange(len(padded)) < len(ids))
        ]
        self.data.write_batch(pa.record_batch(lists, schema=self.schema))

    def _write_documents(self) -> None:
        columns = [pa.array(c, pa.int64()) for c in zip(*self.documents)]
        self.index.write_batch(pa.record_batch(columns, schema=_DOCUMENT_FIELDS))
        self.documents = []

    def __exit__(self, kind, *_) -> None:
        if kind is None:
            if self.n_waiting:
                self._write(np.concatenate(self.waiting))
            if self.documents:
                self._write_documents()
            self.data.close()
            self.index.close()
        for stream in self.streams:
            stream.close()


class SequenceReader:
    """Random access to a data file; local files are memory-mapped and read without a copy."""

    def __init__(self, path: str):
        self.fs, self.path = pa.fs.FileSystem.from_uri(path)
        self.data = self._open(self.path)

    def _open(self, path: str) -> pa.ipc.RecordBatchFileReader:
        local = isinstance(self.fs, pa.fs.LocalFileSystem)
        return pa.ipc.open_file(pa.memory_map(path) if local else self.fs.open_input_file(path))

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """``(doc_id, start, n_tokens)`` of each document, in the order written."""
        index = self._open(self.path + DOCUMENTS)
        for k in range(index.num_record_batches):
            yield from zip(*(column.to_pylist() for column in index.get_batch(k).columns))

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``n``."""
        batch = self.data.get_batch(n // SEQUENCES_PER_BATCH)
        ids, mask = (batch.column(c)[n % SEQUENCES_PER_BATCH].values for c in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start``; a copy is made only across batches."""
        full = self.data.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
        parts = []
        while n > 0 or not parts:
            batch, at = divmod(start, full)
            values = self.data.get_batch(batch).column(0).flatten().to_numpy()[at : at + n]
            parts.append(values)
            start, n = start + len(values), n - len(values)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_sequences(
    docs: DataFrame, tokenizer_path: str, folder: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode all documents in ascending order of id into files in ``folder``; return the list of files.

    The list has ``(part, path, n_documents, n_ids, ids_before)``, one row for
    each file, in order.  A null text counts as empty; each document ends with
    the end id.  Every task attempt writes under a name of its own, and only
    those of successful attempts are listed, so lost executors and repeated
    tasks leave no wrong file in the list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        vocabulary_size = max(encoder(tokenizer_path).tokenizer.get_vocab().values()) + 1
        with SequenceWriter(path, vocabulary_size, length) as out:
            batch = first
            while batch is not None:
                for at in range(0, batch.num_rows, 512):
                    rows = batch.slice(at, 512)
                    for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode_column(rows.column("text"), tokenizer_path)):
                        out.add(doc_id, np.frombuffer(ids, "<u4"))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "n_documents": out.n_documents, "n_ids": out.n_ids}]
        )

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = read.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = cut_lineage(ordered.mapInArrow(write, "part long, path string, n_documents long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, read from the files listed.

    ``start`` counts all ids before the document, over all files.  The checksum
    is of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("ids_before").to_pylist()):
                reader = SequenceReader(path)
                rows = []
                for doc_id, start, n in reader.documents():
                    rows.append((doc_id, before + start, n, zlib.crc32(reader.ids(start, n).astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    _batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
    spread = files.select("path", "ids_before").repartition(
        max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "path"
    )
    return spread.mapInArrow(read, ", ".join(f"{n} long" for n in names))
