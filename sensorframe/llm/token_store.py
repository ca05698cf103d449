"""Store a corpus as one sequence of token ids in binary files, with random access to individual tokens.

A store has three subdirectories::

    codes/       shard files of directly addressable codes, which a training job can memory-map
    documents/   a Parquet index of each document's shard, offset within the shard and token count
    shards/      a Parquet index of each shard's global start position and token count

Each task attempt writes uniquely named shards, and only those of the committed attempt are indexed, so a lost executor
leaves at worst orphaned files. ``shards`` is written last and marks the store as complete.
"""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.llm.addressable_codes import AddressableIds, encode_ids
from sensorframe.llm.pre_tokens import ID_BYTES, EncodingCache, binary_array
from sensorframe.llm.rows import text_or_empty
from sensorframe.llm.tables import read_documents
from sensorframe.llm.vocabularies import (
    LibraryTokenizer,
    read_tokenizer_file,
    tokenizer_path,
)
from sensorframe.llm.workers import PerWorker, slice_by_bytes, use_small_batches
from sensorframe.sources.datasets import IncompleteDataset
from sensorframe.sources.files import Location
from sensorframe.sources.scratch import new_scratch_path

# Bucket width, in tokens, for the range join between positions and shards.
_BUCKET_TOKENS = 1 << 20
_SHARDS_PER_TASK = 32


class _EncodedBatch(NamedTuple):
    """Consecutive tokenized documents, with their start offsets in the task's output and a final end offset."""

    names: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def open_shard(codes_uri: str, shard_name: str) -> AddressableIds:
    """Open a shard, memory-mapping it if it is on a mounted disk and downloading it otherwise."""
    filesystem, codes_dir = _resolve_filesystem(codes_uri)
    with filesystem.open_input_file(posixpath.join(codes_dir, shard_name)) as file:
        return AddressableIds(file.read_buffer())


def _encode_documents(
    batches: Iterator[pa.RecordBatch], cache: EncodingCache, eos_id: int
) -> Iterator[_EncodedBatch]:
    position = 0
    for batch in batches:
        for rows in slice_by_bytes(batch, pc.binary_length(batch["text"]).to_numpy()):
            ids, offsets = cache.ids_of_texts(rows["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _EncodedBatch(
                rows["id"], ids_with_eos, position + offsets + np.arange(len(offsets))
            )
            position += len(ids_with_eos)


def _write_shard(
    codes_uri: str, batches: list[_EncodedBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its document index rows. Shard names sort in token order."""
    base_offset = batches[0].offsets[0]
    shard_name = f"{TaskContext.get().partitionId():08d}-{base_offset:014d}-{uuid.uuid4().hex}.dac"
    filesystem, codes_dir = _resolve_filesystem(codes_uri)
    with filesystem.open_output_stream(posixpath.join(codes_dir, shard_name)) as file:
        file.write(encode_ids([batch.ids for batch in batches]))
    for doc_ids, _, offsets in batches:
        columns = [
            doc_ids,
            pa.repeat(shard_name, len(doc_ids)),
            offsets[:-1] - base_offset,
            np.diff(offsets),
        ]
        yield pa.record_batch(columns, ["id", "shard", "offset", "n_tokens"])


def _build_shard_index(documents: DataFrame) -> DataFrame:
    """Compute shard start positions with a two-level prefix sum: within groups of 1,000 tasks, then across groups."""
    group = F.substring("shard", 1, 5).alias("group")
    shards = documents.groupBy(group, "shard").agg(F.sum("n_tokens").alias("n_tokens"))
    groups = shards.groupBy("group").agg(F.sum("n_tokens").alias("n_tokens"))
    bases = groups.select(
        "group",
        (F.sum("n_tokens").over(Window.orderBy("group")) - F.col("n_tokens")).alias(
            "base"
        ),
    )
    offset_in_group = F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy("shard")
    ) - F.col("n_tokens")
    return shards.join(bases, "group").select(
        "shard", (F.col("base") + offset_in_group).alias("first"), "n_tokens"
    )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write a new store at `path` in ascending `id_column` order.

    Shards roll over at roughly `shard_tokens` tokens, and documents are never split across shards. Null and empty texts
    are stored as `eos_id` alone. Null ids sort last, ties are broken by text hash, and duplicate rows are preserved.
    Empty input produces an empty store. Other columns are ignored, regardless of name.
    """
    spark = documents.sparkSession
    store = Location(spark, path)
    if store.names():
        raise FileExistsError(f"{path} is not empty")
    cache = PerWorker(
        spark,
        lambda content: LibraryTokenizer(content).cache(),
        read_tokenizer_file(tokenizer_file),
    )
    use_small_batches(spark)
    (store / "codes").make_folder()
    codes_uri = (store / "codes").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_documents(batches, cache.get(), eos_id)
        for _, shard_batches in groupby(
            encoded, key=lambda batch: batch.offsets[0] // shard_tokens
        ):
            yield from _write_shard(codes_uri, list(shard_batches))

    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    # The text hash avoids skew by spreading rows with the same id, such as null, across partitions.
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL("shard string, offset long, n_tokens long"),
        ]
    )
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    index.write.parquet((store / "documents").path)
    _build_shard_index(
        spark.read.schema(schema).parquet((store / "documents").path)
    ).write.parquet((store / "shards").path)


def _open_store(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, str]:
    store = Location(spark, path)
    if not (store / "shards" / "_SUCCESS").exists():
        raise IncompleteDataset(f"No finished token store at {path}")
    documents, shards = (
        spark.read.parquet((store / name).path) for name in ("documents", "shards")
    )
    return documents, shards, (store / "codes").uri()


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], codes_uri: str
) -> Iterator[tuple[pa.RecordBatch, AddressableIds]]:
    """Yield each run of consecutive rows with the same ``shard``, together with the opened shard."""
    current_name, shard = None, None
    for batch in batches:
        runs, start = pc.run_end_encode(batch["shard"]), 0
        for shard_name, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if shard_name != current_name:
                current_name = shard_name
                shard = open_shard(codes_uri, shard_name)
            yield batch[start:stop], shard
            start = stop


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each stored document's ``id``, global ``start`` position, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if `packed` is true, a binary value of little-endian unsigned 32-bit integers.
    """
    documents, shards, codes_uri = _open_store(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_rows, shard in _iter_shard_batches(batches, codes_uri):
            for rows in slice_by_bytes(
                index_rows, index_rows["n_tokens"].to_numpy() * ID_BYTES
            ):
                token_counts = rows["n_tokens"].to_pylist()
                ids = np.concatenate(
                    list(map(shard.run, rows["offset"].to_pylist(), token_counts))
                )
                offsets = np.cumsum([0, *token_counts])
                if packed:
                    token_ids = binary_array(ids, offsets * ID_BYTES).cast(pa.binary())
                else:
                    token_ids = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                yield rows.select(["id", "start", "n_tokens"]).append_column(
                    "token_ids", token_ids
                )

    # Index rows are tiny relative to the data they reference, so derive the partition count from the shard count.
    n_partitions = max(
        shards.count() // _SHARDS_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    index = (
        documents.repartition(n_partitions, "shard")
        .join(shards.select("shard", "first"), "shard")
        .withColumn("start", F.col("first") + F.col("offset"))
        .sortWithinPartitions("shard", "offset")
    )
    token_ids = (
        F.lit(None).cast("binary" if packed else "array<int>").alias("token_ids")
    )
    return index.mapInArrow(
        decode_partition, index.select("id", "start", "n_tokens", token_ids).schema
    )


def tokens_at(
    positions: DataFrame, path: str, position_column: str = "position"
) -> DataFrame:
    """Look up the ``token_id`` at each distinct global ``position``. Null and out-of-range positions are dropped."""
    _, shards, codes_uri = _open_store(positions.sparkSession, path)

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shard in _iter_shard_batches(batches, codes_uri):
            ids = shard.at(rows["position"].to_numpy() - rows["first"].to_numpy())
            yield pa.record_batch(
                {"position": rows["position"], "token_id": ids.view(np.int32)}
            )

    position = F.col("position")
    first = F.col("first")
    last = F.col("first") + F.col("n_tokens") - 1
    shard_buckets = F.explode(
        F.sequence(F.floor(first / _BUCKET_TOKENS), F.floor(last / _BUCKET_TOKENS))
    )
    return (
        positions.select(F.col(position_column).cast("long").alias("position"))
        .distinct()
        .withColumn("bucket", F.floor(position / _BUCKET_TOKENS))
        .repartition("bucket")
        .join(shards.withColumn("bucket", shard_buckets), "bucket")
        .filter(position.between(first, last))
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position long, token_id int")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Round-trip documents through a token store and return their start positions, token counts and checksums."""
    path = store or new_scratch_path(spark, "tokens")
    write_token_store(
        read_documents(spark, data_dir),
        path,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return read_token_store(spark, path, packed=True).select(
        F.col("id").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
    )
