"""Round-trip tests for directly addressable codes and the token store."""

import itertools
import shutil
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorframe.llm import token_store
from sensorframe.llm.addressable_codes import AddressableIds, encode_ids
from sensorframe.llm.token_store import (
    read_token_store,
    stored_token_ids,
    tokens_at,
    write_token_store,
)
from sensorframe.sources.datasets import IncompleteDataset
from tests.compare import collect_sorted_rows
from tests.llm.corpus import column, documents
from tests.tables import create_dataframe


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def compute_start_offsets(id_lists: list[list[int]]) -> list[int]:
    return list(itertools.accumulate(map(len, id_lists), initial=0))[:-1]


@pytest.mark.parametrize(
    ("count", "id_range"),
    [(1, 1), (511, 300), (512, 400), (4096, 256), (200_000, 150_000)],
)
def test_random_access_and_range_reads_return_original_ids(count, id_range):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, id_range, count, np.int32)
    codes = AddressableIds(encode_ids(np.array_split(ids, 3)))
    positions = rng.permutation(count)
    assert len(codes) == count
    assert (codes.at(positions) == ids[positions]).all()
    for start, stop in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(0, count + 1, (50, 2))).tolist(),
    ]:
        assert codes.run(start, stop - start).tolist() == ids[start:stop].tolist()


def test_frequent_ids_use_one_byte_regardless_of_value():
    ids = (50_000 - np.random.default_rng(0).zipf(1.3, 1_000_000) % 50_000).astype(
        np.int32
    )
    assert len(encode_ids([ids])) < 1.5 * len(ids)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="Not a file"):
        AddressableIds(b"PAR1" + bytes(60))


def test_multi_shard_store_round_trips_documents_and_supports_position_lookups(
    spark, hard_texts, byte_tokenizer, tmp_path
):
    write_token_store(
        documents(spark, hard_texts).repartition(5),
        str(tmp_path),
        byte_tokenizer,
        shard_tokens=1000,
    )
    expected = encode_with_reference_tokenizer(byte_tokenizer, hard_texts)
    assert len(list(tmp_path.glob("codes/*.dac"))) > 1
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == list(
        zip(
            itertools.count(),
            compute_start_offsets(expected),
            map(len, expected),
            expected,
        )
    )
    token_ids = list(itertools.chain(*expected))
    valid_positions = [*range(0, len(token_ids) - 1, 97), len(token_ids) - 1]
    positions_df = create_dataframe(
        spark, "position long", zip([None, -1, len(token_ids), 0, *valid_positions])
    )
    assert collect_sorted_rows(tokens_at(positions_df, str(tmp_path))) == [
        (position, token_ids[position]) for position in valid_positions
    ]


def test_corpus_is_stored_in_doc_id_order(
    spark, corpus, corpus_rows, byte_tokenizer, many_tasks
):
    expected = encode_with_reference_tokenizer(
        byte_tokenizer, [row["text"] for row in corpus_rows]
    )
    assert collect_sorted_rows(stored_token_ids(spark, corpus)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(
            corpus_rows, compute_start_offsets(expected), expected
        )
    ]


def test_shard_offsets_are_contiguous_across_thousands_of_tasks(spark):
    shard_names = [
        f"{task_id:08d}-{offset:014d}-x.dac"
        for task_id in range(0, 3500, 7)
        for offset in (0, 5, 10)
    ]
    token_counts_df = create_dataframe(
        spark,
        "shard string, n_tokens long",
        [(name, n_tokens) for name in shard_names for n_tokens in (2, 3)],
    )
    assert collect_sorted_rows(token_store._build_shard_index(token_counts_df)) == [
        (name, 5 * i, 5) for i, name in enumerate(shard_names)
    ]


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(
    spark, byte_tokenizer, tmp_path
):
    write_token_store(
        documents(spark, ["a", "b", "b", None], ids=[None, 5, 5, -3]),
        str(tmp_path),
        byte_tokenizer,
        7,
    )
    stored_df = read_token_store(spark, str(tmp_path))
    assert column(stored_df, "id", "start") == [-3, 5, 5, None]
    assert column(stored_df, "token_ids", "start") == [[7], [65, 7], [65, 7], [64, 7]]


def test_ignores_orphaned_shards_and_rejects_overwrites_and_incomplete_stores(
    spark, byte_tokenizer, tmp_path
):
    write_token_store(documents(spark, ["a"]), str(tmp_path), byte_tokenizer)
    shutil.copy(
        next(tmp_path.glob("codes/*.dac")),
        tmp_path / "codes" / "00000000-00000000000000-lost.dac",
    )
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == [
        (0, 0, 2, [64, 0])
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["b"]), str(tmp_path), byte_tokenizer)
    (tmp_path / "shards" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteDataset):
        read_token_store(spark, str(tmp_path))
