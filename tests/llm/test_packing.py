import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dialbook.llm import tokens
from dialbook.llm.corpus import read_table
from dialbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    first_fit,
    pack_pieces,
)
from dialbook.llm.queries import TOKENIZER_FILE, packed_documents
from dialbook.llm.tokens import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def test_first_fit_matches_linear_scan():
    lengths = sorted(random.Random(1).choices(range(1, 101), k=500), reverse=True)
    bin_loads = []
    for length, bin_index, offset in zip(lengths, *first_fit(lengths, 100)):
        bin_loads.append(0)
        assert bin_index == next(
            n for n, load in enumerate(bin_loads) if load + length <= 100
        )
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([101], 100)


def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5_000)
    rng = random.Random(2)
    encode = vocabulary.encoder()
    fragments = [
        *"aBé'sΣİ1.,<| \n\t\x1c\x00\u00a0\u0301\u2003📱",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(30)
        ]
        token_ids, lengths = encode(pa.array(texts))
        assert [*map(list, np.split(token_ids, lengths.cumsum()[:-1]))] == [
            *map(plain_ids, texts)
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load("byte_bpe_50k.json", 50256, by_word=True)
    bpe_vocab = Vocabulary.load("byte_bpe_50k.json", 50256)
    token_ids, _ = bpe_vocab.encoder()(pa.array(["two  words\n"]))
    assert (
        Tokenizer.from_str(bpe_vocab.definition).decode(token_ids[:-1].tolist())
        == "two  words\n"
    )


def test_edge_case_documents_round_trip_through_packing(
    odd_docs, vocabulary, plain_ids
):
    pieces = tokenize_and_split(
        with_clashing_columns(odd_docs), vocabulary, capacity=1000
    )
    pieces = with_clashing_columns(pieces.withColumnRenamed("start", "first"))
    packed = pack_pieces(pieces, capacity=1000, group_pieces=100)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 1000, pad_id=9).collect()
    }
    rows = packed.collect()
    assert_clashing_columns_preserved(rows)

    def read_token_bytes(piece):
        return sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]

    expected = [
        (doc_id, start, len(token_ids), as_bytes(token_ids[start : start + 1000]))
        for doc_id, token_ids in (
            (doc_id, plain_ids(text)) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(token_ids), 1000)
    ]
    actual = [
        (row.doc_id, row.first, row.doc_tokens, bytes(read_token_bytes(row)))
        for row in rows
    ]
    assert_same_rows(actual, expected)
    assert all(
        s.ids[4 * s.n_tokens :] == as_bytes([9] * s.n_padding)
        for s in sequences.values()
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, 0, 1, 4, as_bytes([1] * 4)), (2, 0, 2, 5, as_bytes([1] * 5))]
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    packed = make_df(spark, rows, schema)
    assert_same_rows(
        assemble_sequences(packed, 16).select("n_tokens", "n_padding"),
        [(4, 0), (5, 11)],
    )


def test_empty_input(no_docs, vocabulary):
    assert pack_pieces(tokenize_and_split(no_docs, vocabulary)).collect() == []


def test_query_packs_all_tokens_contiguously_with_high_utilization(
    spark, corpus_folder, plain_ids
):
    docs = read_table(spark, corpus_folder, "documents").collect()
    tokens_by_doc = {doc.doc_id: plain_ids(doc.text) for doc in docs}
    seq_lengths = defaultdict(int)
    covered_positions = defaultdict(list)
    for piece in packed_documents(spark, corpus_folder).orderBy("offset").collect():
        token_ids = tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(as_bytes(token_ids))
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
        covered_positions[piece.doc_id] += range(
            piece.start, piece.start + piece.length
        )
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(token_ids)))
        for doc_id, token_ids in tokens_by_doc.items()
    )
    assert max(seq_lengths.values()) <= 4096 and sum(
        seq_lengths.values()
    ) > 0.99 * 4096 * len(seq_lengths)
