"""Compute exact token counts without shuffling document text.

Each task resolves the token count of each pre-token with a two-tier lookup. The first tier is a compact hash table of
frequent pre-tokens, broadcast once and probed a batch at a time. Misses fall back to the worker-local cache and then
the tokenizer. The table is only an optimization: its contents never affect the counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.pre_tokens import binary_parts, split_pre_tokens
from sensorframe.llm.rows import text_or_empty
from sensorframe.llm.tables import read_documents
from sensorframe.llm.vocabularies import (
    LibraryTokenizer,
    read_tokenizer_file,
    tokenizer_path,
)
from sensorframe.llm.workers import PerWorker, map_texts, slice_texts, use_small_batches

KEY_BYTES = 16
MISSING = -1

# Row n is the mask that selects the first n bytes of a key.
_KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)).view(
    np.uint64
)
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LengthTable:
    """An open-addressing hash table mapping pre-tokens shorter than `KEY_BYTES` to token counts (17 bytes per slot).

    Each key packs the pre-token and its byte length into two 64-bit words, so hash collisions cannot cause false hits.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.keys = keys
        self.lengths = lengths

    @classmethod
    def build(cls, pre_tokens: pa.Array, lengths: list[int]) -> "LengthTable":
        """Build a table from distinct pre-tokens, with a load factor of at most 0.5."""
        capacity = 2 << max(len(pre_tokens) - 1, 1).bit_length()
        table = cls(
            np.zeros((2, capacity), np.uint64), np.full(capacity, MISSING, np.int8)
        )
        keys = cls._keys_of(pre_tokens)
        values = np.array(lengths, np.int8)
        slots = table._first_slots(keys)
        pending = np.arange(len(values))
        while len(pending):
            free_idx = np.flatnonzero(table.lengths[slots] == MISSING)
            new_slots, first_idx = np.unique(slots[free_idx], return_index=True)
            inserted = free_idx[first_idx]
            table.keys[:, new_slots], table.lengths[new_slots] = (
                keys[:, pending[inserted]],
                values[pending[inserted]],
            )
            slots = (np.delete(slots, inserted) + 1) % capacity
            pending = np.delete(pending, inserted)
        return table

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or `MISSING` if it is not in the table."""
        keys = self._keys_of(pre_tokens)
        result = np.full(len(pre_tokens), MISSING, np.int64)
        slots = self._first_slots(keys)
        pending = np.arange(len(result))
        while len(pending):
            lengths = self.lengths[slots]
            hit = (self.keys[0][slots] == keys[0][pending]) & (
                self.keys[1][slots] == keys[1][pending]
            )
            result[pending[hit]] = lengths[hit]
            keep_probing = ~hit & (lengths != MISSING)
            slots = (slots[keep_probing] + 1) % len(self.lengths)
            pending = pending[keep_probing]
        return result

    @staticmethod
    def _keys_of(pre_tokens: pa.Array) -> np.ndarray:
        """Pack pre-tokens into fixed-width keys. Oversized ones get length `KEY_BYTES`, which matches no stored key."""
        data, offsets = binary_parts(pre_tokens)
        sizes = np.minimum(np.diff(offsets), KEY_BYTES)
        padded = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            offsets[:-1]
        ]
        words = padded.view(np.uint64) & _KEY_MASKS.take(sizes, axis=0)
        words.view(np.uint8)[:, -1] = sizes
        return np.ascontiguousarray(words.T)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[0] * _GOLDEN_RATIO_MULTIPLIER + keys[1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO_MULTIPLIER
        return (hashes >> np.uint64(65 - len(self.lengths).bit_length())).astype(
            np.int64
        )


class _TwoTierCounter:
    def __init__(self, tokenizer_bytes: bytes, keys: np.ndarray, lengths: np.ndarray):
        self._table = LengthTable(keys, lengths)
        self._tokenizer = LibraryTokenizer(tokenizer_bytes)
        self._cache = self._tokenizer.cache()

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens = split_pre_tokens(texts, self._tokenizer.marks)
        lengths = self._table.get(pre_tokens.values)
        miss_idx = np.flatnonzero(lengths == MISSING)
        _, offsets = self._cache.ids_of_pre_tokens(pre_tokens.values.take(miss_idx))
        lengths[miss_idx] = np.diff(offsets)
        return pa.array(np.add.reduceat(lengths, pre_tokens.offsets.to_numpy()[:-1]))


def frequent_pre_tokens(
    documents: DataFrame, text_column: str, punctuation: bytes, top_k: int
) -> pa.Array:
    """Return up to `top_k` of the most frequent short pre-tokens in the corpus, breaking ties by byte order.

    Each task flushes its partial counts when its counter fills up, which bounds memory while keeping totals exact.
    """

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        pre_tokens = pa.array(list(counts), pa.binary())
        freqs = pa.array(list(counts.values()), pa.int64())
        return pa.record_batch({"pre_token": pre_tokens, "n": freqs})

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for texts in (texts for batch in batches for texts in slice_texts(batch[0])):
            pre_tokens = split_pre_tokens(texts, punctuation).values
            eligible = pre_tokens.filter(
                pc.less(pc.binary_length(pre_tokens), KEY_BYTES)
            )
            distinct, freqs = (
                field.to_numpy(zero_copy_only=False)
                for field in eligible.value_counts().flatten()
            )
            counts.update(dict(zip(distinct.tolist(), freqs.tolist(), strict=True)))
            if len(counts) > 4 * top_k:
                yield to_record_batch(counts)
                counts.clear()
        yield to_record_batch(counts)

    use_small_batches(documents.sparkSession)
    texts = documents.select(text_or_empty(text_column).alias("text"))
    grouped_counts = texts.mapInArrow(
        compute_partial_counts, "pre_token binary, n long"
    ).groupBy("pre_token")
    most_frequent = (
        grouped_counts.agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pre_token")
        .limit(top_k)
    )
    return most_frequent.toArrow()["pre_token"].combine_chunks()


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    table_size: int = 1 << 17,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer in `tokenizer_file` produces for the untruncated text.

    BOS and EOS tokens are not counted. The broadcast table holds up to `table_size` of the most frequent pre-tokens.
    Null and empty texts have a count of 0. Rows are counted independently, so duplicates and null ids are preserved,
    and empty input produces empty output. Other columns pass through; an existing ``n_tokens`` column is replaced.
    """
    tokenizer_bytes = read_tokenizer_file(tokenizer_file)
    tokenizer = LibraryTokenizer(tokenizer_bytes)
    pre_tokens = frequent_pre_tokens(
        documents, text_column, tokenizer.marks, table_size
    )
    table = LengthTable.build(
        pre_tokens,
        [len(ids) for ids in tokenizer.encode_pre_tokens(pre_tokens.to_pylist())],
    )
    counter = PerWorker(
        documents.sparkSession,
        _TwoTierCounter,
        tokenizer_bytes,
        table.keys,
        table.lengths,
    )
    return documents.withColumn(
        "n_tokens",
        map_texts(text_column, lambda texts: counter.get().count(texts), "long"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context window."""
    with_counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return with_counts.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )
