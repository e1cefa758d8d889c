"""Files of token ids, each id in as few bits as the vocabulary needs.

A file holds, one after another:

- blocks of packed ids, equally many in each but the last, each from a byte of its own;
- the documents' ids and where their token ids end, counted from the file's start;
- the offset of each block, and that behind the last;
- the width of an id in bits, the ids in a block, the numbers of documents without id,
  of documents, and of blocks, and MAGIC.

All numbers are little-endian and have 64 bits. The ids of any span are read by
fetching the blocks around it and unpacking them at once with numpy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labrev.llm.words import slices, utf8

MAGIC = 0x314B434150534449
#: Ids in a block, a multiple of 8.
BLOCK_IDS = 1 << 16
#: A file is closed when it has so many ids or documents; ids read at once, about.
FILE_IDS, FILE_DOCUMENTS, READ_IDS = 1 << 27, 1 << 22, 1 << 20
_ID, _NUMBER, _TAIL = np.dtype("<u4"), np.dtype("<i8"), 48

_FILES = "part int, file int, name string, n_documents long, n_ids long"


def width_of(vocabulary: int) -> int:
    """The least number of bits that tells so many ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits, lowest first."""
    bits = np.unpackbits(ids.astype(_ID).view(np.uint8), bitorder="little").reshape(-1, 32)
    if bits[:, width:].any():
        raise ValueError(f"a token id needs more than {width} bits")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """All whole ids in ``data``; unused bits at its end may look like further ids of 0."""
    n = 8 * len(data) // width
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, bitorder="little").view(_ID)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


class IdWriter:
    """Writes one file; documents without id come first."""

    def __init__(self, out, width: int, block: int):
        self.out, self.width, self.block = out, width, block
        self.held, self.offsets, self.n_ids = np.zeros(0, _ID), [0], 0
        self.doc_ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.n_documents = self.unnamed = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Add documents; ``ends`` tells where the ids of each end in ``ids``."""
        self.doc_ids.append(doc_ids.fill_null(0).to_numpy())
        self.ends.append(ends + self.n_ids)
        self.unnamed += doc_ids.null_count
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)
        ids = np.concatenate([self.held, ids])
        whole = len(ids) // self.block * self.block
        for a in range(0, whole, self.block):
            self._write(ids[a : a + self.block])
        self.held = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self.width)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.held):
            self._write(self.held)
        tail = [self.width, self.block, self.unnamed, self.n_documents, len(self.offsets) - 1, MAGIC]
        for numbers in (*self.doc_ids, *self.ends, self.offsets, tail):
            self.out.write(np.asarray(numbers).astype(_NUMBER).tobytes())
        self.out.close()


class IdReader:
    """One file: its documents, and any span of its ids."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = np.frombuffer(file.read_at(_TAIL, size - _TAIL), _NUMBER)
        if tail[-1] != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.width, self.block, self.unnamed, documents, blocks = map(int, tail[:-1])
        count = 2 * documents + blocks + 1
        table = np.frombuffer(file.read_at(8 * count, size - _TAIL - 8 * count), _NUMBER)
        self.doc_ids, self.ends, self.offsets = np.split(table, [documents, 2 * documents])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` to before ``last``."""
        if first >= last:
            return np.zeros(0, _ID)
        a, b = first // self.block, -(-last // self.block)
        data = self.file.read_at(int(self.offsets[b] - self.offsets[a]), int(self.offsets[a]))
        return unpack(data, self.width)[first - a * self.block : last - a * self.block]


def in_order(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows in ascending order of their ids over all partitions, missing ones first.

    Rows that share an id keep the table's order, so even very many of them are
    spread over partitions.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return numbered.repartitionByRange(doc_id, "_row").sortWithinPartitions(doc_id, "_row").drop("_row")


def write_ids(
    docs: DataFrame,
    folder: str,
    vocabulary: int,
    end: int | None = 0,
    doc_id: str = "doc_id",
    ids: str = "token_ids",
    encode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Write each row's packed 32-bit ids, in the order of the partitions; return a row for each file.

    With ``encode`` the column ``ids`` holds what that function turns into packed ids,
    such as texts, within the task that writes them. ``end`` is added to each document
    unless it is None; null ids are none. Each
    partition writes files of its own, so a task that is run again leaves files that no
    row names. Store the result before reading from it: each evaluation writes anew.
    An empty table has no files.
    """
    width = width_of(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        part, rows, out = TaskContext.get().partitionId(), [], None

        def close() -> None:
            out.close()
            rows[-1] += [out.n_documents, out.n_ids]

        for batch in batches:
            for a, b in slices(batch.column(1)):
                data, at = utf8(encode(batch.column(1)[a:b]) if encode else batch.column(1)[a:b])
                own, ends = np.frombuffer(data.tobytes(), _ID), at[1:] // _ID.itemsize
                if end is not None:
                    own, ends = np.insert(own, ends, end), ends + np.arange(1, b - a + 1)
                if out is None or out.n_ids >= FILE_IDS or out.n_documents >= FILE_DOCUMENTS:
                    if out:
                        close()
                    system.create_dir(root)
                    name = f"{part:07d}-{len(rows):04d}-{uuid.uuid4().hex}.ids"
                    rows.append([part, len(rows), name])
                    out = IdWriter(system.open_output_stream(f"{root}/{name}", compression=None), width, BLOCK_IDS)
                out.add(batch.column(0)[a:b], own, ends)
        if out:
            close()
        names = [c.split()[0] for c in _FILES.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select(F.col(doc_id).cast("long"), ids).mapInArrow(write, _FILES)


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) for each document of the files, ``files`` being stored rows of :func:`write_ids`.

    ``start`` counts the ids of all documents before it, over all files. Each file is
    read by a task of its own, some documents at a time.
    """
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{root}/{name}") as file:
                    yield from _documents(IdReader(file), before)

    # A row for each file, so a window over all of them is small, and each then goes to its own task.
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def _documents(file: IdReader, before: int) -> Iterator[pa.RecordBatch]:
    at, a = np.concatenate([[0], file.ends]), 0
    while a < len(file.ends):
        b = max(a + 1, int(np.searchsorted(at, at[a] + READ_IDS, side="right")) - 1)
        edges = ((at[a : b + 1] - at[a]) * _ID.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(edges), pa.py_buffer(file.ids(int(at[a]), int(at[b])))])
        doc_ids = pa.array(file.doc_ids[a:b], mask=np.arange(a, b) < file.unnamed)
        columns = [doc_ids, pa.array(at[a:b] + before), pa.array(np.diff(at[a : b + 1])), packed]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "token_ids"])
        a = b
