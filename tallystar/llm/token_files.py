"""Write a corpus as one ordered stream of packed token ids, and read it back.

The output folder holds one `tokens-<n>.s8b` file per document id range and a Parquet `index` table.
Each file is a sequence of independently readable frames. A frame header holds the magic bytes
`S8B1`, the document count, the body size and the body's CRC-32. The body holds one entry per
document, then the Simple-8b encoded token ids. The index records each frame's location and global
token offset. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import struct
import zlib
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import DataError
from tallystar.llm import ragged, simple8b
from tallystar.llm.documents import select_id_and_text
from tallystar.llm.prefix_sums import with_prefix_sum
from tallystar.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    create_output_folder,
    open_file,
    published_file,
)
from tallystar.llm.tokenizing import TextEncoder
from tallystar.session import materialize, get_shuffle_partitions
from tallystar.sources.files import FileSystem

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4sIQI4x")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_FRAMES_SCHEMA = "file string, offset long, size long, n_tokens long"


def write_tokens(
    docs: DataFrame, location: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids in `doc_id` order.

    Null text is treated as empty and yields only `end_id`. Every row is a separate document. Rows
    with the same id are adjacent, in an order that depends only on their text, and null ids sort
    last. Other columns are ignored. Empty input produces an empty index.

    Args:
        location: A new or empty folder in storage shared by all executors.
        tokenizer_path: Path to a `tokenizers` JSON file. Only the driver needs access to it.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    folder = create_output_folder(spark, location)
    # Break ties by input partition id, so identical rows can be split across range partitions.
    order = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    keyed = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed.repartitionByRange(
        get_shuffle_partitions(spark), *order
    ).sortWithinPartitions(*order)
    write_fn = partial(_write_partition, folder, encoder, end_id)
    frames = materialize(
        map_batches(sorted_docs.select("doc_id", "text"), write_fn, _FRAMES_SCHEMA)
    )
    index = with_prefix_sum(frames, "n_tokens", "start", ["file", "offset"])
    index.write.parquet(f"{folder}/index")


def read_tokens(
    spark: SparkSession, location: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The read fails if any frame has a checksum mismatch.

    Args:
        as_bytes: Return `ids` as binary (little-endian unsigned 32-bit integers), not as an array.
    """
    folder = FileSystem(spark, location).absolute(location)
    index = spark.read.schema(f"{_FRAMES_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    frames = index.repartition(get_shuffle_partitions(spark), "file", "offset")
    ids_type = "binary" if as_bytes else "array<long>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return map_batches(frames, partial(_read_frames, folder, as_bytes), schema)


def _write_partition(
    folder: str, encoder: Broadcast, end_id: int, batches: Batches
) -> Batches:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    filename = f"tokens-{TaskContext.get().partitionId():09d}.s8b"
    frames = []
    with published_file(f"{folder}/{filename}") as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            frame = _encode_frame(chunk["doc_id"], np.diff(offsets) + 1, ids)
            frame_location = {
                "file": filename,
                "offset": file.tell(),
                "size": len(frame),
            }
            frames.append(frame_location | {"n_tokens": len(ids)})
            file.write(frame)
    yield pa.RecordBatch.from_pylist(frames)


def _encode_frame(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    entries = np.empty(len(doc_ids), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["n_tokens"] = lengths
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    body = entries.tobytes() + simple8b.encode(ids)
    return _HEADER.pack(_MAGIC, len(entries), len(body), zlib.crc32(body)) + body


def _read_frames(folder: str, as_bytes: bool, batches: Batches) -> Batches:
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{frame['file']}") as file:
            data = file.read_at(frame["size"], frame["offset"])
        magic, n_docs, size, checksum = _HEADER.unpack_from(data.ljust(_HEADER.size))
        body = memoryview(data)[_HEADER.size :]
        if (magic, size, checksum) != (_MAGIC, len(body), zlib.crc32(body)):
            raise DataError(f"{frame['file']} is damaged at byte {frame['offset']}")
        entries = np.frombuffer(body, _ENTRY_DTYPE, n_docs)
        ids = simple8b.decode(body[entries.nbytes :])
        offsets = ragged.lengths_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"], mask=entries["has_id"] == 0),
                "start": frame["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    ragged.to_blobs(ids.astype("<u4", copy=False), offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
                ),
            }
        )
