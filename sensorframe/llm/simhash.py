"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

If two fingerprints within Hamming distance k are split into b blocks, at least b - k blocks match. Using every
combination of b - k blocks as a join key therefore finds all matching pairs. Three measures prevent quadratic row
growth and task skew on large duplicate clusters: only distinct fingerprints are joined, large buckets are split into
tiles that are compared in separate tasks, and each tile pair emits only the edges of a spanning forest.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName
from sensorframe.llm.rows import document_key, unique_column_name
from sensorframe.llm.tables import read_documents
from sensorframe.llm.workers import map_texts
from sensorframe.operators.graph import connected_components
from sensorframe.operators.lookup import join_group_aggregates
from sensorframe.operators.tiles import label_connected_components, build_tile_pairs
from sensorframe.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Join keys are sized so that at most roughly this many unrelated fingerprints share a bucket.
BUCKET_SIZE = 128
TILE_SIZE = 1024
# Number of salt values used to spread documents with the same fingerprint across tasks.
SALTS = 256


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace, and
    only A-Z are lowercased. Every occurrence of a shingle counts. A text with fewer than `shingle_words` words forms a
    single shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, fingerprint_batch, "long")


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    Larger corpora get more masks, each covering more bits.
    """
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {BITS // 4}")
    n_blocks = max_distance + 1
    while n_fingerprints > BUCKET_SIZE * 2 ** (
        BITS * (n_blocks - max_distance) / n_blocks
    ):
        n_blocks += 1
    blocks = [
        (1 << BITS * (block + 1) // n_blocks) - (1 << BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the near-duplicate pairs between two tiles, as (fingerprint, root) edges."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_idx, right_idx = np.nonzero((distances <= max_distance) & (distances > 0))
    if not len(left_idx):
        return np.empty((0, 2), np.int64)
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = label_connected_components(
        len(nodes), node_idx[left_idx], node_idx[len(left) + right_idx]
    )
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each row's connected component of near duplicates.

    The input must be materialized and unique on ``fingerprint``.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                (left.values.to_numpy(), right.values.to_numpy())
                for left, right in zip(*batch.columns)
            )
            edges = np.unique(
                np.concatenate(
                    [_spanning_edges(*pair, max_distance) for pair in tiles]
                ),
                axis=0,
            )
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    masks = F.lit(block_masks(fingerprints.count(), max_distance)).cast("array<long>")
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    keyed = keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    tile_pairs = build_tile_pairs(
        keyed, ["mask", "bits"], "fingerprint", TILE_SIZE
    ).select("left", "right")
    components = connected_components(
        tile_pairs.mapInArrow(verify_candidates, "one long, other long")
    )
    return fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        *fingerprints.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    key = document_key(id_column, text_column).alias("key")
    return documents.select(
        key, simhash(text_column, shingle_words).alias("fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Rows are connected if their fingerprints are within Hamming distance `max_distance`. Texts are fingerprinted without
    truncation; see `simhash`. Null and empty texts have fingerprint 0 and are clustered like any other. Duplicate rows
    are preserved. Rows with null ids are also clustered, and a group with only null ids has a null ``component_id``.
    Empty input produces empty output. Other columns are ignored, regardless of name.
    """
    hashed = materialize(
        _fingerprint_documents(documents, shingle_words, id_column, text_column)
    )
    hashed = hashed.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)))
    deduped = hashed.groupBy("fingerprint").agg(
        F.min("key.id").alias("first_id"), F.collect_set("salt").alias("salts")
    )
    clustered = cluster_fingerprints(materialize(deduped), max_distance)
    components = join_group_aggregates(
        clustered, ["group"], {"component_id": F.min("first_id")}
    )
    salted = components.select(
        "fingerprint", F.explode("salts").alias("salt"), "component_id"
    )
    return hashed.join(salted, ["fingerprint", "salt"]).select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, leaving its columns unchanged.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by text hash.
    """
    hashed = _fingerprint_documents(documents, shingle_words, id_column, text_column)
    clustered = cluster_fingerprints(
        materialize(hashed.groupBy("fingerprint").agg(F.min("key").alias("key"))),
        max_distance,
    )
    key = unique_column_name(documents, "key")
    keys_to_keep = clustered.groupBy("group").agg(F.min("key").alias(key)).select(key)
    # Cast to the exact type of the materialized key so the join reuses the dropDuplicates shuffle.
    keyed = documents.withColumn(
        key,
        document_key(id_column, text_column).cast(keys_to_keep.schema[key].dataType),
    )
    return keyed.dropDuplicates([key]).join(keys_to_keep, key).drop(key)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    )
