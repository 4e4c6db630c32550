"""Store a corpus as a single stream of token ids in seekable Simple-8b shard files for training.

A shard contains, all little-endian: the encoded words, the block table, the document table, and a trailer with
their three lengths and a magic number. The Parquet table ``manifest`` next to the shards lists each shard and its
offset in the stream. It is written last and acts as the commit: every task attempt writes to a unique file name,
so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from lastleg.llm.batches import limit_batch_bytes, lengths_to_offsets, chunk_ranges
from lastleg.llm.corpus import deduplicate_by_doc_id, select_texts
from lastleg.llm.simple8b import BLOCK_DTYPE, decode, encode
from lastleg.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, TokenizationConfig
from lastleg.session import create_literal_df, get_shuffle_partitions
from lastleg.sources.files import Folder
from lastleg.sources.scratch import releasing_shuffles

MAGIC = b"TOKS8B01"
TRAILER_FORMAT = "<QQQ8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_WORD_DTYPE = np.dtype("<u8")
_SHARD_SCHEMA = "shard bigint, file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start bigint"
_READ_BATCH_TOKENS = 1 << 21


def write_token_files(
    docs: DataFrame, tokenization: TokenizationConfig, folder: str
) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order, one shard per shuffle partition.

    ``folder`` must not already contain a corpus and must be accessible to both Spark and PyArrow. A null or empty
    text produces only the end token. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated on it.
    Texts are never truncated, other columns are ignored, and empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    get_encoder = tokenization.on_executors(spark)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = limit_batch_bytes(batches)
        if (first_batch := next(bounded_batches, None)) is not None:
            shard_id = TaskContext.get().partitionId()
            file_name = f"shard-{shard_id:06d}-{uuid4().hex}.s8b"
            documents = _write_shard(
                f"{uri}/{file_name}",
                chain([first_batch], bounded_batches),
                get_encoder(),
            )
            stats = {
                "first_doc_id": documents["doc_id"][0],
                "n_documents": len(documents),
                "n_tokens": documents["n_tokens"].sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **stats}]
            )

    with releasing_shuffles(spark):
        shards = sorted(
            _range_partition_by_id(select_texts(deduplicate_by_doc_id(docs)))
            .mapInArrow(write_partition, _SHARD_SCHEMA)
            .collect()
        )
    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = create_literal_df(
        spark,
        [(*shard, start) for shard, start in zip(shards, starts)],
        _MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.parquet(target / "manifest")


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``.

    The bounds are computed from that column alone, whereas a global sort would read all the text to sample them.
    """
    n_shards = get_shuffle_partitions(texts.sparkSession)
    lower_bounds = texts.approxQuantile(
        "doc_id", [shard / n_shards for shard in range(n_shards)], 0.1 / n_shards
    )
    # Bucketizer needs at least one inner split, so a single shard uses one above every possible id.
    bounds = sorted(set(lower_bounds))[1:] or [2.0**64]
    bucketed = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="doc_id", outputCol="shard"
    ).transform(texts)
    return bucketed.repartitionById(
        len(bounds) + 1, bucketed["shard"].cast("int")
    ).sortWithinPartitions("doc_id")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    source = Folder(spark, folder)
    uri = source.uri
    n_partitions = get_shuffle_partitions(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{uri}/{shard['file']}")
            with filesystem.open_input_file(path) as file:
                yield from ShardReader(file).batches(shard["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(source / "manifest")
    repartitioned = manifest.repartitionById(
        n_partitions, (manifest["shard"] % n_partitions).cast("int")
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class ShardReader:
    """Random-access reader for the token ids in an open shard file. Does not require Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer = file.read_at(
            struct.calcsize(TRAILER_FORMAT),
            max(file.size() - struct.calcsize(TRAILER_FORMAT), 0),
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        n_words, n_blocks, n_documents, _ = struct.unpack(TRAILER_FORMAT, trailer)
        self.blocks = self._read(BLOCK_DTYPE, n_blocks, n_words * _WORD_DTYPE.itemsize)
        self.documents = self._read(
            DOCUMENT_DTYPE,
            n_documents,
            n_words * _WORD_DTYPE.itemsize + self.blocks.nbytes,
        )
        self._word_offsets = np.append(self.blocks["offset"], n_words)
        self._id_offsets = lengths_to_offsets(self.blocks["n_values"])

    def _read(self, dtype: np.dtype, count: int, position: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * dtype.itemsize, position), dtype
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = np.searchsorted(self._id_offsets, start, "right") - 1
        end_block = np.searchsorted(self._id_offsets, stop)
        start_word, end_word = self._word_offsets[[start_block, end_block]]
        values = decode(
            self._read(
                _WORD_DTYPE, end_word - start_word, start_word * _WORD_DTYPE.itemsize
            ),
            self.blocks[start_block:end_block],
        )
        return values[
            start - self._id_offsets[start_block] : stop - self._id_offsets[start_block]
        ].astype(TOKEN_ID_DTYPE)

    def batches(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents in batches bounded by token count."""
        offsets = lengths_to_offsets(self.documents["n_tokens"])
        for start, end in chunk_ranges(self.documents["n_tokens"], _READ_BATCH_TOKENS):
            ids = np.split(
                self.ids(offsets[start], offsets[end]),
                offsets[start + 1 : end] - offsets[start],
            )
            yield pa.record_batch(
                {
                    "doc_id": self.documents["doc_id"][start:end],
                    "start": shard_start + offsets[start:end],
                    "n_tokens": self.documents["n_tokens"][start:end],
                    "ids": pa.array(
                        [document.tobytes() for document in ids], pa.binary()
                    ),
                }
            )


def _write_shard(
    uri: str, batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> np.ndarray:
    """Stream the documents into a new shard and return its document table."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    block_tables, document_tables, n_words = [], [], 0
    with filesystem.open_output_stream(path) as file:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            words, blocks = encode(ids)
            file.write(words.tobytes())
            blocks["offset"] += n_words
            n_words += len(words)
            block_tables.append(blocks)
            document_tables.append(
                np.rec.fromarrays(
                    [batch["doc_id"].to_numpy(), np.diff(offsets)], DOCUMENT_DTYPE
                )
            )
        blocks, documents = np.concatenate(block_tables), np.concatenate(
            document_tables
        )
        trailer = struct.pack(
            TRAILER_FORMAT, n_words, len(blocks), len(documents), MAGIC
        )
        file.write(blocks.tobytes() + documents.tobytes() + trailer)
    return documents


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
