"""Load a pretrained SentencePiece vocabulary. The library is used only to read the model file."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece

from biblake.llm.kernels.arrays import (
    build_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
)
from biblake.llm.kernels.symbols import SPACE
from biblake.llm.kernels.trie import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's marker for a space inside a piece, and the decoded text of its unknown piece.
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Size of the text chunks within which duplicate units are processed only once.
UNIT_DEDUP_CHUNK_BYTES = 6 << 20


class Vocabulary:
    """The bytes and log score of each piece by id, with whitespace markers decoded as spaces.

    ``piece_to_id`` maps the bytes of normal pieces to their ids. ``byte_ids`` holds the ids of the
    256 byte-fallback pieces used for out-of-vocabulary characters.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: np.ndarray,
        piece_to_id: Mapping[bytes, int],
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        self.spelled, self.offsets = flatten_binary_column(pa.array(pieces))
        self.lengths = np.diff(self.offsets)
        self.scores = scores
        self.byte_ids = np.array(byte_ids)
        self.unknown_id = unknown_id
        self.trie = DoubleArrayTrie(piece_to_id)
        self.is_character = np.zeros(len(pieces), bool)
        self.is_character[
            [i for piece, i in piece_to_id.items() if len(piece.decode()) == 1]
        ] = True
        self.is_marked = np.zeros(len(pieces), bool)
        self.is_marked[[i for piece, i in piece_to_id.items() if piece[0] == SPACE]] = (
            True
        )
        self._apart = np.ones(1 << 16, bool)
        self._apart[
            [a << 8 | b for piece in piece_to_id for a, b in zip(piece, piece[1:])]
        ] = False

    def units(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts into units by splitting at boundaries that no piece can span.

        Returns the dictionary-encoded units and the offset of each text's first unit. Units, mostly
        words, can be segmented independently. As in SentencePiece, a space is first prepended to
        each non-empty text.
        """
        data, offsets = flatten_binary_column(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return build_binary_column(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    A unigram model's scores are log probabilities and are used unchanged. A BPE model stores only
    merge ranks, which are converted to log probabilities using Zipf's law. The model's
    normalization rules are not applied.
    """
    return _read_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@cache
def _read_vocabulary(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    piece_to_id = {
        model.id_to_piece(i).replace(WHITESPACE_MARKER, " ").encode(): i
        for i in normal_ids
    }
    id_to_piece = {i: piece for piece, i in piece_to_id.items()} | {
        model.unk_id(): UNKNOWN_TEXT.encode()
    }
    id_to_piece |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}

    normal_scores = np.array([model.get_score(i) for i in normal_ids])
    if np.array_equal(normal_scores, normal_scores.round()):
        zipf_weights = 1 / np.arange(1, len(normal_scores) + 1)
        normal_scores = np.log(zipf_weights / zipf_weights.sum())
    scores = np.full(len(ids), normal_scores.min() - 10)
    scores[normal_ids] = normal_scores
    return Vocabulary(
        [id_to_piece.get(i, b"") for i in ids],
        scores,
        piece_to_id,
        byte_ids,
        model.unk_id(),
    )
