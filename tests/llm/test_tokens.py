"""Tests for tokenization, sequence packing and compressed token files."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from flightlag.llm.packing import assemble_sequences, pack_documents
from flightlag.llm.rans import CorruptDataError, FrequencyTable
from flightlag.llm.token_files import read_token_files, write_token_files
from flightlag.llm.tokens import TOKEN_DTYPE, Vocabulary
from tests.llm.corpora import (
    make_edge_case_rows,
    get_reference_token_ids,
    generate_text,
    table,
    tokenizer_path,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ROWS = [
    (i * 7 % 60, generate_text(i, 5 * i), "a") for i in range(60)
] + make_edge_case_rows()


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, TOKEN_DTYPE).tolist()


def encoded(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


def expected_documents(tokenizer_name, eos_id):
    return sorted(
        zip(
            [row[0] for row in ROWS],
            get_reference_token_ids(tokenizer_name, [row[1] for row in ROWS], eos_id),
        ),
        key=repr,
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    fragments = [
        *"    \n\n\t\r.,!?\"')=1aAsΣé漢😀̸́ \u0085 　\x00\x1c",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary.from_file(tokenizer_path(name), 5)
    texts = [
        "".join(fragments[n] for n in rng.integers(len(fragments), size=size % 40))
        for size in range(4000)
    ]
    expected = get_reference_token_ids(name, texts, 5)
    assert encoded(vocabulary, texts) == expected
    assert encoded(vocabulary, texts[::-1]) == expected[::-1]


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = [generate_text(seed, 40) for seed in range(5)]
    assert encoded(Vocabulary(tokenizer.to_str(), 0), texts) == [
        [*tokenizer.encode(text).ids, 0] for text in texts
    ]


def test_packed_segments_reconstruct_documents_and_sequences(spark):
    segments = pack_documents(
        table(spark, ROWS),
        Vocabulary.from_file(tokenizer_path(BYTE_BPE), 0),
        sequence_length=100,
    )
    token_stream, documents = [], []
    for segment in sorted(
        segments.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.start == 0:
            documents.append((segment.doc_id, []))
        assert (segment.sequence_id, segment.offset) == divmod(
            len(token_stream), 100
        ) and segment.offset + segment.length <= 100
        assert (segment.start, segment.doc_start + segment.start) == (
            len(documents[-1][1]),
            len(token_stream),
        )
        assert len(unpack_token_ids(segment.ids)) == segment.length > 0
        documents[-1][1].extend(unpack_token_ids(segment.ids))
        token_stream += unpack_token_ids(segment.ids)
    assert sorted(documents, key=repr) == expected_documents(BYTE_BPE, 0)

    sequences = assemble_sequences(segments, 100).orderBy("sequence_id").collect()
    assert [
        token
        for row in sequences
        for token in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == token_stream


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    empty_documents = table(spark, [(doc_id, "", "a") for doc_id in range(documents)])
    segments = pack_documents(
        empty_documents,
        Vocabulary.from_file(tokenizer_path(BYTE_BPE), 0),
        sequence_length=8,
    )
    sequences = (
        assemble_sequences(segments, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [unpack_token_ids(row.ids) for row in sequences] == [[0] * 8, last]
    assert [boundary.offset for boundary in sequences[0].boundaries] == list(range(8))


@settings(deadline=None, max_examples=30, database=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=20), st.integers(0, 3000))
def test_rans_encode_decode_round_trip(alphabet, count):
    symbols = np.random.default_rng(count).choice(alphabet, count)
    coder = FrequencyTable.from_counts(np.bincount(alphabet) ** 9)
    assert coder.decode(*coder.encode(symbols), count).tolist() == symbols.tolist()


def test_rans_approaches_entropy_bound_and_detects_truncated_stream():
    symbols = np.random.default_rng(0).zipf(1.3, 200_000) % 5000
    counts = np.bincount(symbols)
    coder = FrequencyTable.from_counts(counts)
    states, words = coder.encode(symbols)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    )
    with pytest.raises(CorruptDataError):
        coder.decode(states, words[:-1], len(symbols))


def test_token_files_round_trip_in_order_and_detect_corruption(spark, tmp_path):
    path = tmp_path / "a corpus"
    vocabulary = Vocabulary.from_file(tokenizer_path(WORD_BPE), 1)
    write_token_files(table(spark, ROWS), vocabulary, str(path), block_bytes=3000)
    actual = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        row[0] for row in ROWS if row[0] is not None
    ) + [None] * 3
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert sorted(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in actual], key=repr
    ) == expected_documents(WORD_BPE, 1)

    with pytest.raises(FileExistsError):
        write_token_files(table(spark, ROWS), vocabulary, str(path))

    token_file = min(path.glob("*.rans"))
    content = bytearray(token_file.read_bytes())
    content[len(content) // 2] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(path)).collect()
