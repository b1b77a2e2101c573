"""A common interface to tokenizer libraries: token ids as Arrow lists, and the bytes of each id.

Token ids decode to the text with a leading space, matching SentencePiece's default behaviour.
Special tokens are never added, and special token strings in the input are treated as ordinary text.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from protonflow.llm.arrays import to_binary_array, get_binary_buffers, to_list_array
from protonflow.llm.bpe import BpeTokenizer, byte_level_alphabet
from protonflow.llm.texts import iter_chunks

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_MERGE_BATCH_SIZE = 2**21


class Vocabulary(ABC):
    """Base class for tokenizer vocabularies. ``token_bytes`` maps each token id to its bytes."""

    token_bytes: pa.Array

    @abstractmethod
    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        """Encode space-prefixed texts as lists of token ids."""

    def spells(self, ids: pa.Array, prefixed_texts: pa.Array) -> pa.Array:
        """Return whether each list of token ids decodes to the exact bytes of its text."""
        data, token_offsets = get_binary_buffers(self.token_bytes.take(ids.flatten()))
        offsets = ids.offsets.to_numpy()
        return pc.equal(
            to_binary_array(data, token_offsets[offsets - offsets[0]]),
            prefixed_texts.cast("binary"),
        )


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE vocabulary loaded from a ``.json`` file of the ``tokenizers`` library."""

    def __init__(self, path: str | Path) -> None:
        self._bpe = BpeTokenizer(path, special_strings=False)
        if self._bpe.normalizer is not None:
            raise ValueError(
                f"{path} rewrites its text, so its tokens cannot be aligned"
            )
        byte_decoder = {
            symbol: bytes([byte]) for byte, symbol in enumerate(byte_level_alphabet())
        }
        tokenizer = Tokenizer.from_file(str(path))
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.token_bytes = pa.array(
            b"".join(
                byte_decoder.get(symbol, symbol.encode()) for symbol in token or ""
            )
            for token in tokens
        )

    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        chunks = (
            _to_strings(prefixed_texts[rows])
            for rows in iter_chunks(prefixed_texts, _MERGE_BATCH_SIZE)
        )
        encoded = map(self._bpe.encode, chunks)
        return pa.concat_arrays(
            [to_list_array(ids.view(np.int32), offsets) for ids, offsets in encoded]
        )


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary loaded from a SentencePiece ``.model`` that prepends a space to each text."""

    def __init__(self, path: str | Path) -> None:
        self._model = SentencePieceProcessor(model_file=str(path))
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._spans_words = any(
            re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces
        )
        self.token_bytes = pa.array(
            (
                bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )

    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        """Encode texts, tokenizing each distinct word only once unless a piece can span words."""
        if self._spans_words:
            return self._encode_each(prefixed_texts)
        data, offsets = get_binary_buffers(prefixed_texts)
        is_space = data == ord(" ")
        starts_word = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
        # Keep a single trailing space with its word; on its own it would encode as an empty text.
        starts_word[offsets[1:] - 1] = False
        starts_word[offsets] = True
        word_offsets = np.flatnonzero(starts_word)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._encode_each(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _encode_each(self, prefixed_texts: pa.Array) -> pa.Array:
        texts = pc.utf8_slice_codeunits(prefixed_texts, 1)
        encoded = (
            self._model.encode(_to_strings(texts[rows]), num_threads=1)
            for rows in iter_chunks(texts)
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        )


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``directory`` (default: ``TOKENIZER_DIR`` from the environment)."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
    return (
        SentencePieceVocabulary(path)
        if path.suffix == ".model"
        else ByteLevelVocabulary(path)
    )


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()
