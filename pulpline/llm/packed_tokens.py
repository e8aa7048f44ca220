"""Token files: the ids of documents in fixed-width bit packing.

A file holds blocks of `BLOCK` ids, each id in the fewest bits that fit the
vocabulary, then an index and the index's position:

    blocks   little-endian 64-bit words, 64 ids in as many words as an id has bits
    index    four 64-bit numbers (bits per id, ids, documents, blocks), the byte
             offset of every block, the id count of every document, the document
             ids, and one byte for each document that is 1 where its id is null
    end      8 bytes, where the index begins, and the 8 bytes b"PACKEDID"

Any range of ids is read by unpacking just the blocks it touches.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.pieces import encoder
from pulpline.llm.storage import save
from pulpline.llm.textarrays import text_chunks
from pulpline.session import run_folder

#: Ids in a block, a multiple of 64.
BLOCK = 1 << 16
_END = b"PACKEDID"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits in `bits` bits each, filled up with zeros to a multiple of 64 ids."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.ravel()[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first n ids of a packed block."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    out = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        out[:, k] = value & mask
    return out.ravel()[:n]


#: Names of file systems in Spark's paths that Arrow calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_path(path: str) -> str:
    """The path of a file that Spark names `path`, as Arrow names it."""
    scheme, mark, rest = path.partition("://")
    if scheme in ("wasb", "wasbs"):
        rest = rest.replace(".blob.core.", ".dfs.core.", 1)
    return _SCHEMES.get(scheme, scheme) + mark + rest


def _open(path: str, write: bool = False):
    """A stream on a local path or one on HDFS, S3, Azure or Google storage.

    Object stores take their credentials from the workers' environment.
    """
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(arrow_path(path))
    if write:
        system.create_dir(name.rpartition("/")[0], recursive=True)
        return system.open_output_stream(name)
    return system.open_input_file(name)


class TokenFile:
    """Random access to the ids of one token file."""

    def __init__(self, path: str):
        self.file = _open(path)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != _END:
            raise ValueError(f"{path} is not a token file")
        at = int(np.frombuffer(tail[:8], "<u8")[0])
        index = self.file.read_at(size - 16 - at, at)
        self.bits, self.n_ids, docs, blocks = np.frombuffer(index, "<u8", 4).astype(np.int64).tolist()
        self.offsets = np.frombuffer(index, "<u8", blocks + 1, 32).astype(np.int64)
        self.counts = np.frombuffer(index, "<u8", docs, 40 + 8 * blocks).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 40 + 8 * (blocks + docs))
        self.nulls = np.frombuffer(index, np.uint8, docs, 40 + 8 * (blocks + 2 * docs)).astype(bool)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop - 1 of the file."""
        parts = [np.zeros(0, np.uint32)]
        for block in range(start // BLOCK, -(-stop // BLOCK) if stop > start else 0):
            first = block * BLOCK
            lo, hi = self.offsets[block:block + 2].tolist()
            ids = unpack(self.file.read_at(hi - lo, lo), self.bits, min(BLOCK, self.n_ids - first))
            parts.append(ids[max(start - first, 0):stop - first])
        return np.concatenate(parts)

    def documents(self, batch: int = 16) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's position in the file and its ids, reading `batch` blocks at once."""
        i = 0
        while i < len(self.counts):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + batch * BLOCK, "right")) - 1)
            ids = self.read(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                yield k, ids[self.starts[k] - self.starts[i]:self.starts[k + 1] - self.starts[i]]
            i = j


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append `end_id` and write token files in ascending order of the document id.

    Returns one row per file in that order: part, path, docs, ids, start (ids in
    all files before it).  A task that is run again writes a new file, and only
    files listed here count.  Null texts are empty; null ids come first; rows
    with one id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        bits = max(1, (max(encode.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)).bit_length())
        part = TaskContext.get().partitionId()
        path, out = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids", None
        waiting, held, at, offsets, counts, names, nulls, total = [], 0, 0, [0], [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or _open(path, write=True)
            names.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            nulls.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
            for chunk in text_chunks(batch.column(1)):
                ids, bounds = encode.encode(chunk)
                ids = np.insert(ids, bounds[1:], end_id)
                counts.append(np.diff(bounds) + 1)
                total += len(ids)
                waiting.append(ids)
                held += len(ids)
                while held >= BLOCK:
                    ids = np.concatenate(waiting)
                    full = pack(ids[:BLOCK], bits)
                    out.write(full)
                    offsets.append(offsets[-1] + len(full))
                    waiting, held = [ids[BLOCK:]], held - BLOCK
        if out is None:
            return
        if held:
            full = pack(np.concatenate(waiting), bits)
            out.write(full)
            offsets.append(offsets[-1] + len(full))
        counts, names, nulls = (np.concatenate(x) for x in (counts, names, nulls))
        out.write(b"".join(np.asarray(x, "<i8").tobytes() for x in (
            [bits, total, len(counts), len(offsets) - 1], offsets, counts, names)))
        out.write(nulls.astype(np.uint8).tobytes() + np.asarray([offsets[-1]], "<u8").tobytes() + _END)
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "docs": [len(counts)], "ids": [total]})

    tie = F.xxhash64(text_col)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), tie.alias("tie"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text"))
    files = save(ordered.mapInArrow(write, "part int, path string, docs long, ids long"), "token-file-list")
    # One row per file, so a single window over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document in token files: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it, ids_crc32 is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in file.documents()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids, pa.int64(), mask=file.nulls), "start": start + file.starts[:-1],
                    "n_tokens": file.counts, "ids_crc32": pa.array(sums, pa.int64())})

    n = files.count()
    return (files.select("path", "start").repartition(max(n, 1))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
