"""Tests for subword tokenization using exhaustive search and exact round trips."""

from __future__ import annotations

import math
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from biblake.llm import pieces, queries
from biblake.llm.kernels import lattice as lattice_module
from biblake.llm.kernels.arrays import flatten_binary_column
from biblake.llm.kernels.lattice import Lattice
from biblake.llm.kernels.trie import DoubleArrayTrie
from biblake.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.folders import sample_dir
from tests.llm import corpora

quick_settings = settings(max_examples=100, deadline=None, database=None)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)


def enumerate_segmentations(text):
    """Yield every token ID sequence that encodes the text, using the reference tokenizer's IDs."""
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        prefix = text[:length]
        piece_id = (
            0
            if "▁" in prefix
            else REFERENCE_TOKENIZER.piece_to_id(prefix.replace(" ", "▁"))
        )
        fallback = [
            REFERENCE_TOKENIZER.piece_to_id(f"<0x{byte:02X}>")
            for byte in text[0].encode()
        ]
        if piece_id or length == 1:
            yield from (
                ([piece_id] if piece_id else fallback) + rest
                for rest in enumerate_segmentations(text[length:])
            )


@quick_settings
@given(st.sets(st.binary(min_size=1, max_size=3)), st.randoms())
def test_trie_matches_naive_search(keys, rng):
    key_to_id = {key: i for i, key in enumerate(keys)}
    strings = [b"".join(rng.choices([*keys, b"\0", b"\xff"], k=4)) for _ in range(3)]
    data, offsets = flatten_binary_column(pa.array(strings))
    assert set(zip(*DoubleArrayTrie(key_to_id).matches(data, offsets))) == {
        (offset + pos, key_id)
        for offset, string in zip(offsets, strings)
        for pos in range(len(string))
        for key, key_id in key_to_id.items()
        if string.startswith(key, pos)
    }


@quick_settings
@given(st.text("the ring\né▁🦩", min_size=1, max_size=10))
def test_lattice_matches_exhaustive_search(text):
    vocabulary = load_vocabulary()
    scores = vocabulary.scores
    segmentations = list(enumerate_segmentations(f" {text}"))
    (best_ids,) = pieces.encode_texts(vocabulary, pa.array([text])).to_pylist()
    assert best_ids in segmentations
    assert scores[best_ids].sum() == pytest.approx(
        max(scores[ids].sum() for ids in segmentations)
    )

    lattice = Lattice(vocabulary, *flatten_binary_column(pa.array([f" {text}"])))
    log_likelihood = np.logaddexp.reduce([scores[ids].sum() for ids in segmentations])
    assert lattice.log_likelihoods(scores) == pytest.approx([log_likelihood])
    counts = np.zeros(len(scores))
    for ids in segmentations:
        np.add.at(counts, ids, 3 * math.exp(scores[ids].sum() - log_likelihood))
    assert np.allclose(lattice.expected_counts(scores, np.array([3])), counts)


def test_results_are_independent_of_block_size(monkeypatch):
    vocabulary = load_vocabulary()
    strings = [
        " " * 400,
        "the" * 200,
        corpora.random_text(random.Random(1), 100),
        "🦩é語" * 50,
        "a",
    ]

    def compute_lattice_outputs():
        lattice = Lattice(vocabulary, *flatten_binary_column(pa.array(strings)))
        counts = lattice.expected_counts(vocabulary.scores, np.arange(len(strings)) + 1)
        best = lattice.best_segmentations(vocabulary.scores)
        return np.concatenate(
            [lattice.log_likelihoods(vocabulary.scores), counts, *best]
        )

    single_block_outputs = compute_lattice_outputs()
    for block_size in (1, 7, 150):
        monkeypatch.setattr(lattice_module, "BLOCK_BYTES", block_size)
        assert np.allclose(compute_lattice_outputs(), single_block_outputs, rtol=1e-9)


@quick_settings
@given(st.lists(st.none() | st.text(), min_size=1))
def test_any_text_round_trips(texts):
    ids = pieces.encode_texts(load_vocabulary(), pa.array(texts, pa.string()))
    assert (
        pieces.decode_ids(load_vocabulary(), ids).cast(pa.string()).to_pylist() == texts
    )


def test_token_ids_are_compatible_with_reference_tokenizer():
    texts = ["Hello, world!", "  two spaces\r\n", "<s> naïve 語 🦩", ""]
    actual_ids = pieces.encode_texts(load_vocabulary(), pa.array(texts))
    assert REFERENCE_TOKENIZER.decode(actual_ids.to_pylist()) == texts
    reference_ids = pa.array(
        REFERENCE_TOKENIZER.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    )
    assert (
        pieces.decode_ids(load_vocabulary(), reference_ids)
        .cast(pa.string())
        .to_pylist()
        == texts
    )


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    # Reuse the published vocabulary with random scores and the model type set to unigram.
    rng = random.Random(2)
    model = bytearray(REFERENCE_TOKENIZER.serialized_model_proto())
    offset = 0
    for _ in range(REFERENCE_TOKENIZER.get_piece_size()):
        struct.pack_into(
            "<f", model, offset + 5 + model[offset + 3], -rng.uniform(5, 15)
        )
        offset += 2 + model[offset + 1]
    path = tmp_path / "unigram.model"
    path.write_bytes(model + b"\x12\x02\x18\x01")

    texts = [f"{corpora.random_text(rng, 6)}  unbelievable\n🦩" for _ in range(100)]
    reference_ids = sentencepiece.SentencePieceProcessor(str(path)).encode(
        texts, num_threads=1
    )
    actual_ids = pieces.encode_texts(
        load_vocabulary(str(path)), pa.array(texts)
    ).to_pylist()
    assert list(map(sorted, actual_ids)) == list(map(sorted, reference_ids))
    assert reference_ids != REFERENCE_TOKENIZER.encode(texts, num_threads=1)


def test_edge_cases(spark):
    long_text = corpora.random_text(random.Random(3), 800_000)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "▁",
        long_text,
        "a" * 20_000,
        "the" * 30_000,
    ]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, [(None, t) for t in texts]), "token_ids"
    )
    encoded = pieces.encode(docs, load_vocabulary())
    results = pieces.decode(encoded.drop("text"), load_vocabulary()).collect()
    assert [row.text for row in results] == texts and all(
        row.round_trips for row in results
    )
    assert [row.token_ids for row in results[:2]] == [None, []]
    corpora.assert_clashing_columns_kept(results)
    assert pieces.encode(docs.limit(0), load_vocabulary()).collect() == []


def test_decode_handles_invalid_token_ids(spark):
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE2>")
    df = spark.createDataFrame(
        [([lead_byte_id],), ([None, 10**6],), ([1, 2],)], "token_ids array<int>"
    )
    decoded = pieces.decode(df, load_vocabulary()).collect()
    assert [row.text for row in decoded] == ["\ufffd", " ⁇  ⁇ ", ""]


def test_every_sample_document_round_trips(spark):
    results = queries.piece_ids(spark, sample_dir("sf0.001")).collect()
    assert len(results) == 200 and all(
        row.round_trips and row.n_tokens for row in results
    )
