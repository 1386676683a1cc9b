"""Storage for a tokenized corpus as Huffman-coded binary files, sorted by ascending ``doc_id``.

A store is a folder of ``part-NNNNNN.tokens`` files and a Parquet ``index``. Numbers are little-endian::

    file    "HUFTOK01", tokens per block u32, vocabulary size u32, code length per token ID u8, then records
    record  doc_id presence flag u8, doc_id i64, token count u32, payload size in bytes u32,
            bit offset of each block u32, payload (Huffman codes, most significant bit first, padded to a byte)

All files share one Huffman code, built from corpus-wide token frequencies. The index splits the files into extents of
whole records so that any number of tasks can read them. It is committed last, and the store is not valid without it.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.llm.frames import select_id_and_text
from stocktake.llm.huffman import HuffmanCode, compute_code_lengths
from stocktake.llm.tokens import ENCODE_BYTES, Encoder
from stocktake.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    split_batches_by_size,
)
from stocktake.operators.ranking import with_exclusive_cumsum
from stocktake.sinks.workspace import materialize, ship_package, short_lived_scratch
from stocktake.sources.files import list_names, literal_path, resolve_hadoop_path

MAGIC = b"HUFTOK01"
_HEADER = struct.Struct("<8sII")
_RECORD = struct.Struct("<?qII")
_EXTENT_DDL = "file string, part int, offset long, bytes long, n_tokens long"

Batches = Iterator[pa.RecordBatch]


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each text without truncation and write the token IDs to ``folder``, which must be new or empty.

    Every row becomes a record, including duplicates. Null or empty text produces only the end token, and rows with
    a null ``doc_id`` sort first. Empty input creates a store with no token files. Other columns are ignored.

    Args:
        folder: Output path on a file system accessible to both Spark and pyarrow, such as HDFS or a shared mount.
        max_bits: Maximum code length. The decoding table has ``2 ** max_bits`` entries.
        block_ids: Number of tokens between checkpoints. Seeking to a token decodes at most this many extra tokens.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    vocab_size = encoder.id_count
    id_type = np.min_scalar_type(vocab_size - 1)
    with short_lived_scratch():
        tokenized = select_id_and_text(docs).mapInArrow(
            partial(_tokenize, encoder, id_type), "doc_id long, ids binary"
        )
        tokenized = materialize(tokenized, "token-ids")
        code = HuffmanCode(
            compute_code_lengths(_count_ids(tokenized, id_type, vocab_size), max_bits),
            block_ids,
        )
        records = tokenized.mapInArrow(
            partial(_to_records, code, id_type),
            "doc_id long, n_tokens long, record binary",
        )
        sorted_records = records.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "record"
        )
        write_file = partial(_write_file, code, _qualify_uri(spark, folder))
        extents = materialize(
            sorted_records.mapInArrow(write_file, _EXTENT_DDL), "extents"
        )
        with_exclusive_cumsum(
            extents, "start", col("n_tokens"), ["part", "offset"]
        ).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian u32).
    """
    ship_package(spark)
    extents = spark.read.parquet(literal_path(f"{folder}/index"))
    n_partitions = max(spark.sparkContext.defaultParallelism, extents.count() // 32)
    return extents.repartitionByRange(n_partitions, "start").mapInArrow(
        partial(_read_extents, _qualify_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _tokenize(encoder: Encoder, id_type: np.dtype, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", ENCODE_BYTES):
        token_ids, token_offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(token_ids.astype(id_type), token_offsets),
            }
        )


def _count_ids(tokenized: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token ID across the corpus. Per-task and final counts have at most one row per ID."""

    def count_partition(batches: Batches) -> Batches:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            partial_counts += np.bincount(
                flatten_to_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, seen long")
        .groupBy("id")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _to_records(code: HuffmanCode, id_type: np.dtype, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "ids", 2**17):
        data, byte_offsets = flatten_to_bytes(batch["ids"])
        token_offsets = byte_offsets // id_type.itemsize
        token_counts, encoded = np.diff(token_offsets), code.encode(
            data.view(id_type), token_offsets
        )
        records = [
            _RECORD.pack(doc_id is not None, doc_id or 0, n_tokens, len(payload))
            + checkpoints.astype("<u4").tobytes()
            + payload
            for doc_id, n_tokens, (checkpoints, payload) in zip(
                batch["doc_id"].to_pylist(), token_counts.tolist(), encoded
            )
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": token_counts, "record": records}
        )


def _write_file(code: HuffmanCode, folder_uri: str, batches: Batches) -> Batches:
    """Write one partition to a hidden temporary file and then rename it, so that task retries are idempotent."""
    chunks = split_batches_by_size(batches, "record")
    if (first_chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_name = f"part-{task.partitionId():06d}.tokens"
    temp_path = f"{folder}/.{file_name}.{task.taskAttemptId()}"
    extents = []
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as file:
        file.write(
            _HEADER.pack(MAGIC, code.block_ids, len(code.lengths))
            + code.lengths.tobytes()
        )
        for chunk in chain([first_chunk], chunks):
            records = flatten_to_bytes(chunk["record"])[0]
            extents.append(
                (
                    file_name,
                    task.partitionId(),
                    file.tell(),
                    len(records),
                    chunk["n_tokens"].sum().as_py(),
                )
            )
            file.write(records)
    file_system.move(temp_path, f"{folder}/{file_name}")
    column_types = {
        "file": pa.string(),
        "part": pa.int32(),
        "offset": pa.int64(),
        "bytes": pa.int64(),
        "n_tokens": pa.int64(),
    }
    yield pa.record_batch(list(zip(*extents)), schema=pa.schema(column_types))


def _read_extents(folder_uri: str, batches: Batches) -> Batches:
    file_system, folder = FileSystem.from_uri(folder_uri)
    code = None
    for extent in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{extent['file']}") as file:
            code = code or _read_huffman_code(file)
            records = file.read_at(extent["bytes"], extent["offset"])
        if len(records) < extent["bytes"]:
            raise EOFError(f"{extent['file']} is shorter than the index says")
        yield _from_records(code, records, extent["start"])


def _read_huffman_code(file: pa.NativeFile) -> HuffmanCode:
    magic, block_ids, vocab_size = _HEADER.unpack(file.read(_HEADER.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    return HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8), block_ids)


def _from_records(code: HuffmanCode, records: bytes, start: int) -> pa.RecordBatch:
    doc_ids = []
    token_counts = []
    checkpoints = []
    byte_offset = 0
    while byte_offset < len(records):
        has_id, doc_id, n_tokens, payload_size = _RECORD.unpack_from(
            records, byte_offset
        )
        bit_offsets = np.frombuffer(
            records, "<u4", code.block_counts(n_tokens), byte_offset + _RECORD.size
        )
        byte_offset += _RECORD.size + bit_offsets.nbytes
        doc_ids.append(doc_id if has_id else None)
        token_counts.append(n_tokens)
        checkpoints.append(bit_offsets + np.int64(8 * byte_offset))
        byte_offset += payload_size
    token_offsets = sizes_to_offsets(token_counts)
    token_ids = to_binary_array(
        code.decode(records, np.concatenate(checkpoints), np.array(token_counts)),
        token_offsets,
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": start + token_offsets[:-1],
            "n_tokens": token_counts,
            "ids": token_ids,
        }
    )
