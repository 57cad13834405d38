"""File format that stores token ids as compressed byte or bit planes, with an index for random access.

Ids are split into fixed-size chunks. Each chunk is transposed into 4 byte planes or 32 bit planes, and each plane is
compressed as a separate zstandard frame. The high planes are all zeros and the middle ones are skewed, which the
compressor cannot exploit when they are interleaved.

File layout (all numbers are little-endian):

    frames      the planes of each chunk, least significant first
    index       one zstandard frame of int64: the offset of every frame and the end of the last, then the document
                ids, then the document lengths
    trailer     index offset (uint64), document count (uint64), ids per chunk (uint32), planes (uint32), "TOKPLNS1"
"""

import struct
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelspark.llm.batches import Batches, compute_num_partitions, compute_num_tasks
from reelspark.llm.task_files import (
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
    unique_filename,
)
from reelspark.llm.tokenizing import ID_TYPE, serialize_ids, make_encoder_factory
from reelspark.operators.scale.runs import lengths_to_offsets, find_run_offsets
from reelspark.session import task_slots
from reelspark.sources.location import Location

PLANES = {"byte": 4, "bit": 32}

_MAGIC = b"TOKPLNS1"
_TRAILER = "<QQII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_IDS_PER_READ = 1 << 21


def to_planes(ids: np.ndarray, num_planes: int) -> np.ndarray:
    """Transpose ids into one row of bytes per plane, from the least to the most significant byte or bit."""
    byte_planes = np.ascontiguousarray(
        ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    )
    if num_planes == PLANES["byte"]:
        return byte_planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)]
    )


def from_planes(planes: list[np.ndarray], num_ids: int) -> np.ndarray:
    """Reconstruct `num_ids` ids from their planes. Inverse of `to_planes`."""
    ids = np.zeros(num_ids, ID_TYPE)
    bit_width = 32 // len(planes)
    for i, plane in enumerate(planes):
        if plane.any():
            ids |= (
                np.unpackbits(plane, count=num_ids) if bit_width == 1 else plane
            ).astype(ID_TYPE) << i * bit_width
    return ids


class TokenFileWriter:
    """Streams documents into one file, buffering less than one chunk of ids."""

    def __init__(
        self, sink: pa.NativeFile, chunk_ids: int, num_planes: int, level: int
    ):
        self.sink = sink
        self.chunk_ids = chunk_ids
        self.planes = num_planes
        self.compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.pending = np.empty(0, ID_TYPE)
        self.frame_offsets = [0]
        self.doc_ids = []
        self.lengths = []
        self.n_documents = self.n_tokens = 0

    def _write_chunks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.chunk_ids):
            for plane in to_planes(ids[start : start + self.chunk_ids], self.planes):
                self.frame_offsets.append(
                    self.frame_offsets[-1]
                    + self.sink.write(self.compressor.compress(plane))
                )

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(doc_ids.copy())
        self.lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self.pending, ids])
        full_chunks, self.pending = np.split(
            ids, [len(ids) - len(ids) % self.chunk_ids]
        )
        self._write_chunks(full_chunks)

    def finish(self) -> None:
        self._write_chunks(self.pending)
        index = np.concatenate(
            [self.frame_offsets, *self.doc_ids, *self.lengths]
        ).astype("<i8")
        self.sink.write(self.compressor.compress(index.tobytes()))
        trailer = (
            self.frame_offsets[-1],
            self.n_documents,
            self.chunk_ids,
            self.planes,
            _MAGIC,
        )
        self.sink.write(struct.pack(_TRAILER, *trailer))


class TokenFile:
    """Random-access reader for a token file. Document `doc_ids[i]` spans tokens `[bounds[i], bounds[i + 1])`."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.decompress = zstandard.ZstdDecompressor().decompress
        index_end = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        index_start, num_docs, self.chunk_ids, self.planes, _ = struct.unpack(
            _TRAILER, trailer
        )
        index = np.frombuffer(
            self.decompress(source.read_at(index_end - index_start, index_start)), "<i8"
        )
        self.frame_offsets, self.doc_ids, lengths = np.split(
            index, len(index) - num_docs * np.array([2, 1])
        )
        self.bounds = lengths_to_offsets(lengths)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self.frame_offsets[
            chunk_index * self.planes : (chunk_index + 1) * self.planes + 1
        ]
        frames = self.source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            np.frombuffer(self.decompress(frames[a:b]), np.uint8)
            for a, b in pairwise(offsets - offsets[0])
        ]
        return from_planes(
            planes, min(self.chunk_ids, self.bounds[-1] - chunk_index * self.chunk_ids)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, reading only the chunks that contain them."""
        chunks = map(
            self._chunk, range(start // self.chunk_ids, -(-stop // self.chunk_ids))
        )
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[
            start % self.chunk_ids :
        ][: stop - start]


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_path: str,
    end_id: int,
    planes: str = "byte",
    chunk_ids: int = 1 << 16,
    level: int = 1,
    documents_per_part: int = 8192,
    bytes_per_part: int = 32 << 20,
    ids_per_file: int = 1 << 25,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids under `folder` in ascending `doc_id` order.

    File names sort in the same order. A task rolls over to a new file once the current one reaches `ids_per_file`;
    documents are never split. A null or empty text is encoded as just `end_id`. Rows with the same id are all written,
    ordered by text. Rows with a null id cannot be ordered and are dropped. Other columns are ignored.

    The input is split into parts that meet both `..._per_part` limits on average, with at most eight parts per task.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, end_id)
    path = folder.uri
    num_planes = PLANES[planes]

    def write_partition(batches: Batches) -> Batches:
        encoded_batches = get_encoder().encode_batches(batches)
        for file_index, first_batch in zip(count(), encoded_batches):
            name = unique_filename(
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}", "tok"
            )
            with create_file(path, name) as sink:
                writer = TokenFileWriter(sink, chunk_ids, num_planes, level)
                for doc_ids, ids, lengths in chain([first_batch], encoded_batches):
                    writer.add(doc_ids.to_numpy(), ids, lengths)
                    if writer.n_tokens >= ids_per_file:
                        break
                writer.finish()
                stats = {
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                    "n_bytes": [sink.tell()],
                }
            yield pa.record_batch({"file": [name], **stats})

    keyed_df = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    num_slots = task_slots(docs.sparkSession)
    num_tasks = max(
        num_slots,
        compute_num_tasks(
            compute_num_partitions(keyed_df, documents_per_part, bytes_per_part),
            num_slots,
        ),
    )
    sorted_df = keyed_df.repartitionByRange(num_tasks, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    commit_manifest(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder)


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(find_run_offsets(file.bounds[:-1] // _IDS_PER_READ)):
        bounds = file.bounds[start : stop + 1]
        ids = serialize_ids(file.ids(bounds[0], bounds[-1]), np.diff(bounds))
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:stop],
                "start": file_start + bounds[:-1],
                "ids": ids,
            }
        )


def read_token_files(folder: Location) -> DataFrame:
    """Return `(doc_id, start, ids)` per document, with its global token offset and its ids as little-endian uint32."""
    path = folder.uri
    manifest_df = read_manifest(folder, _MANIFEST_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{path}/{entry['file']}") as source:
                yield from _read_document_batches(
                    TokenFile(source), entry["file_start"]
                )

    # The unpartitioned window covers one row per file, no more than the file listing Spark holds for any scan.
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    offsets_df = manifest_df.select("file", file_start.alias("file_start")).repartition(
        max(manifest_df.count(), 1)
    )
    return offsets_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")
