"""Tests for tokenization, sequence packing and binary token files."""

import math
import shutil
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from lastleg.llm import queries, simple8b
from lastleg.llm.differencing import balance_windows
from lastleg.llm.packing import pack_documents, plan_windows
from lastleg.llm.plain_words import LETTERS, PlainWordTokenizer, plain_word_mask
from lastleg.llm.token_files import ShardReader, read_token_files, write_token_files
from lastleg.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    TokenizationConfig,
    resolve_vocabulary_file,
)
from tests.llm.samples import collect_by_doc_id, documents, generate_words

TEXT_FRAGMENTS = [*"ab AÉéΣ日1.,'!\n\t  ́😀", "  ", "'s", "word", "<|endoftext|>"]
EDGE_CASE_TEXTS = {
    -3: None,
    1: "",
    2: "Two  words.\n",
    5: " ".join(generate_words(Random(5), 60_000)),
    2**40: "é😀 z",
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (2, EDGE_CASE_TEXTS[2]),
    (2**40, "a lesser text"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def tokenization():
    return TokenizationConfig.from_file(
        resolve_vocabulary_file("byte_bpe_50k.json"), end_id=7
    )


def compute_expected_token_ids(tokenization, texts):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, tokenization.end_id]
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def checksum(ids):
    return crc32(np.array(ids, TOKEN_ID_DTYPE).tobytes())


def load_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "with a prefix space"]
)
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(
        str(
            resolve_vocabulary_file(
                name if name.endswith("json") else "byte_bpe_50k.json"
            )
        )
    )
    if not name.endswith("json"):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    rng = Random(6)
    encoder = Encoder(tokenizer.to_str(), 1)
    texts = {
        doc_id: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for doc_id in range(3000)
    }
    expected = list(
        compute_expected_token_ids(
            TokenizationConfig(tokenizer.to_str(), 1), texts
        ).values()
    )
    for start in (0, 1500):
        ids, offsets = encoder.encode(pa.array(texts.values())[start : start + 1500])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected[
            start : start + 1500
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_word_tokenizer_matches_full_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(name)))
    rng = Random(7)
    words = [
        " " + "".join(rng.choices(LETTERS, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in PlainWordTokenizer.of(tokenizer).encode(pa.array(words)).tolist()
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(words, add_special_tokens=False)
    ]
    assert plain_word_mask(pa.array(words)).all()
    assert not plain_word_mask(
        pa.array(["", " ", "a", "  a", " a\n", " a1", " it's", " e\u0301", " ×", " Σ"])
    ).any()


def test_fast_path_is_disabled_for_unsupported_tokenizers():
    with_normalizer, with_splitter, with_added_tokens = (
        Tokenizer.from_file(str(resolve_vocabulary_file("byte_bpe_50k.json")))
        for _ in range(3)
    )
    with_normalizer.normalizer = normalizers.Replace("ae", "ä")
    uppercase_splitter = pre_tokenizers.Split(Regex("[A-Z]"), "merged_with_next")
    with_splitter.pre_tokenizer = pre_tokenizers.Sequence(
        [uppercase_splitter, with_splitter.pre_tokenizer]
    )
    with_added_tokens.add_tokens(["courier"])
    assert [
        PlainWordTokenizer.of(tokenizer)
        for tokenizer in (with_normalizer, with_splitter, with_added_tokens)
    ] == [None] * 3


def test_differencing_on_known_examples():
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [11, 11, 8]
    assert [load for load, _ in balance_windows([5, 5, 5, 4, 4, 3, 3, 1], 3)] == [
        11,
        10,
        9,
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_differencing_matches_karmarkar_karp_reference(count):
    for seed in range(40):
        # Sample sizes from a wide range to avoid ties.
        sizes = Random(seed).sample(range(1, 10**15), seed + 1)
        partitions = [[size] + [0] * (count - 1) for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: loads[0] - loads[-1]
            )
            partitions.append(
                sorted(map(sum, zip(left, reversed(right), strict=True)), reverse=True)
            )
        windows = balance_windows(sizes, count)
        assert [sum(sizes[item] for item in items) for _, items in windows] == [
            load for load in partitions[0] if load
        ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.integers(1, 32),
    st.sampled_from([0, 0.02, math.inf]),
)
def test_windows_contain_each_token_once_within_capacity(
    lengths, capacity, max_padding
):
    windows = plan_windows(np.array(lengths, np.int64), capacity, max_padding)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    token_positions = [
        (doc, start + offset)
        for window in windows
        for doc, start, length in window
        for offset in range(length)
    ]
    assert sorted(token_positions) == [
        (doc, offset) for doc, length in enumerate(lengths) for offset in range(length)
    ]


def test_padding_limit_trades_document_splits_for_fewer_windows():
    lengths = np.full(200, 600)
    assert len(plan_windows(lengths, 1024, math.inf)) == 200
    assert len(plan_windows(lengths, 1024, 0.01)) <= 119


def test_packing_edge_case_rows(spark, tokenization):
    sequences = pack_documents(
        documents(spark, EDGE_CASE_ROWS), tokenization, capacity=64
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    pieces = []
    for row in sequences:
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        assert ids[row.n_tokens :] == [7] * (64 - row.n_tokens)
        pieces += [
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length])
            for piece in row.pieces
        ]
    reconstructed_ids = {}
    for doc_id, _, ids in sorted(pieces):
        reconstructed_ids.setdefault(doc_id, []).extend(ids)
    assert reconstructed_ids == compute_expected_token_ids(
        tokenization, EDGE_CASE_TEXTS
    )
    assert pack_documents(documents(spark, []), tokenization).isEmpty()


def test_packs_sample_corpus_losslessly_with_low_padding(spark, data_root):
    expected = compute_expected_token_ids(
        queries.load_packing_tokenization(), load_sample_texts(data_root / "sf0.01")
    )
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    doc_lengths = dict.fromkeys(expected, 0)
    sequence_lengths = {}
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.985 * 1024 * len(sequence_lengths)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=12))
def test_simple8b_round_trip(runs):
    rng = Random(len(runs))
    values = [
        rng.choice([rng.getrandbits(bits), 2**bits - 1])
        for bits, count in runs
        for _ in range(count)
    ]
    words, blocks = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, blocks).tolist() == values
    if len(blocks) > 1:
        assert (
            simple8b.decode(words[blocks["offset"][1] :], blocks[1:]).tolist()
            == values[simple8b.BLOCK_VALUES :]
        )


def test_simple8b_matches_known_encoding():
    words, _ = simple8b.encode(
        np.array([0] * 120 + [1, 2, 40_000, 2**63, 5], np.uint64)
    )
    assert words.tolist() == [
        0,
        12 << 60 | 40_000 << 40 | 2 << 20 | 1,
        15 << 60 | 2,
        14 << 60 | 5,
        2**63,
    ]


def test_token_files_round_trip_edge_case_rows_and_ignore_orphaned_shards(
    spark, tokenization, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = tmp_path / "token files"
    write_token_files(documents(spark, EDGE_CASE_ROWS), tokenization, str(output_dir))
    shards = sorted(output_dir.glob("*.s8b"), key=lambda path: path.stat().st_size)
    shutil.copy(shards[0], output_dir / "shard-000000-of-a-lost-attempt.s8b")

    expected = compute_expected_token_ids(tokenization, EDGE_CASE_TEXTS)
    start_offsets = accumulate(map(len, expected.values()), initial=0)
    assert len(shards) > 1
    assert collect_by_doc_id(
        read_token_files(spark, str(output_dir)), "start", "n_tokens", "ids"
    ) == {
        doc_id: (start, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for (doc_id, ids), start in zip(expected.items(), start_offsets)
    }
    assert (
        ShardReader(pa.BufferReader(shards[-1].read_bytes())).ids(5000, 9000).tolist()
        == expected[5][5000:9000]
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shards[-1].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenization, str(output_dir))


def test_token_files_round_trip_empty_input(spark, tokenization, tmp_path):
    write_token_files(documents(spark, []), tokenization, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_files_round_trip_sample_corpus(spark, data_root):
    word_bpe_config = TokenizationConfig.from_file(
        resolve_vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    expected = sorted(
        compute_expected_token_ids(
            word_bpe_config, load_sample_texts(data_root / "sf0.001")
        ).items()
    )
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted(
        queries.token_file_checksums(spark, str(data_root / "sf0.001")).collect()
    ) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(expected, start_offsets)
    ]
