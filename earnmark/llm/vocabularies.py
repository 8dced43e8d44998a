"""Pretrained tokenizer wrappers for alignment, exposing a text's token ids and each token's bytes.

A tokenizer embeds the contents of its file, so only the driver needs to read the path. Input texts
must start with a space, and no special tokens are added.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from earnmark.llm.batches import (
    binary_array,
    concat_bytes,
    list_array,
    expand_group_indices,
)

SPACE_MARKER = "▁"
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
MEMO_BYTES = 96 * 1024**2
_CACHE_ENTRY_OVERHEAD = 120
# Uncached words are batched into phrases of this size, as call overhead dominates for short words.
_PHRASE_WORDS = 24

EncodeFunction = Callable[[list[str]], list[list[int]]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str
    spellings: list[bytes]
    # Whether encoding word by word gives the same ids as encoding the whole text.
    by_word: bool

    @classmethod
    def load(cls, path: str) -> ByteLevelTokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        non_printable = sorted({*range(256)} - {*PRINTABLE_BYTES})
        to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        vocab = {
            i: token
            for token, i in config["model"]["vocab"].items()
            if i not in added_tokens
        }
        bytes_by_id = added_tokens | {
            i: token.translate(to_latin).encode("latin-1") for i, token in vocab.items()
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        by_word = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
            == ("ByteLevel", True)
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        return cls(
            definition,
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            by_word,
        )

    def encoder(self) -> EncodeFunction:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(self.definition)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = True
        return lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer whose model prepends a space to each text."""

    definition: bytes
    spellings: list[bytes]
    by_word: bool

    @classmethod
    def load(cls, path: str) -> PieceTokenizer:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in range(model.vocab_size())
        ]
        token_bytes = [
            bytes.fromhex(piece[3:5]) if model.is_byte(i) else piece.encode()
            for i, piece in enumerate(pieces)
        ]
        by_word = not any(re.search("[^ ] ", piece) for piece in pieces)
        return cls(model.serialized_model_proto(), token_bytes, by_word)

    def encoder(self) -> EncodeFunction:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        return lambda texts: model.encode([text[1:] for text in texts], num_threads=1)


Tokenizer = ByteLevelTokenizer | PieceTokenizer


class PairEncoder:
    """Encodes texts with two tokenizers, caching the token ids of recently seen words."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._encoders = (a.encoder(), b.encoder())
        self._by_word = a.by_word and b.by_word
        self._spellings = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in (a, b)
        ]
        self.token_sizes = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._forget()

    def encode(self, texts: pa.BinaryArray) -> list[pa.ListArray]:
        """Return the token ids from tokenizers A and B for texts that start with a space.

        A text gets no ids if it is only that space, or if either tokenizer fails to round-trip it.
        """
        text = concat_bytes(texts)
        sizes = pc.binary_length(texts).to_numpy()
        ends = np.cumsum(sizes)
        is_boundary = self._borders(text)
        # Keep a trailing space with its word, since SentencePiece emits no tokens for a lone space.
        is_boundary[ends - 1] = False
        is_boundary[0] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(text, np.diff(boundaries)).dictionary_encode()
        cache_idx = self._numbers(words.dictionary)
        codes = words.indices.to_numpy()
        first_word_idx = np.searchsorted(boundaries, ends - sizes)

        has_ids = np.diff(self._offsets[0])[cache_idx] > 0
        is_valid_text = np.logical_and.reduceat(has_ids[codes], first_word_idx) & (
            sizes > 1
        )
        in_valid_text = is_valid_text.repeat(np.diff(first_word_idx, append=len(codes)))
        encoded = []
        for ids, offsets in zip(self._ids, self._offsets):
            counts = (offsets[cache_idx + 1] - offsets[cache_idx])[
                codes
            ] * in_valid_text
            word_idx, position = expand_group_indices(counts)
            token_ids = ids[offsets[cache_idx][codes][word_idx] + position]
            encoded.append(
                list_array(token_ids, np.add.reduceat(counts, first_word_idx))
            )
        return encoded

    def _borders(self, text: np.ndarray) -> np.ndarray:
        return (
            _find_word_boundaries(text)
            if self._by_word
            else np.zeros(len(text) + 1, bool)
        )

    def _forget(self) -> None:
        # Maps each word to its cache index. A tokenizer's offsets map that to a slice of its ids.
        self._known: dict[bytes, int] = {}
        self._ids, self._offsets = [np.empty(0, np.int32)] * 2, [
            np.zeros(1, np.int64)
        ] * 2
        self._memo_bytes = 0

    def _numbers(self, words: pa.BinaryArray) -> np.ndarray:
        if self._memo_bytes > MEMO_BYTES:
            self._forget()
        word_bytes = words.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._known.get, word_bytes, repeat(-1)), np.int64, len(words)
        )
        # If a phrase fails to round-trip, retry its words individually.
        for words_per_phrase in (_PHRASE_WORDS, 1):
            if len(misses := np.flatnonzero(cache_idx < 0)):
                resolved = misses[self._learn(words.take(misses), words_per_phrase)]
                cache_idx[resolved] = len(self._known) + np.arange(len(resolved))
                self._known.update(zip(word_bytes[resolved], count(len(self._known))))
        return cache_idx

    def _learn(self, words: pa.BinaryArray, words_per_phrase: int) -> np.ndarray:
        """Encode words in phrases, cache the ids of those resolved, and return a mask of them.

        A word that fails to round-trip on its own is cached with no ids.
        """
        text = concat_bytes(words)
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        is_phrase_end = ~self._borders(text)[ends]
        is_phrase_end[words_per_phrase - 1 :: words_per_phrase] = True
        phrases = binary_array(text, np.diff(ends[is_phrase_end], prepend=0))
        texts = phrases.cast(pa.string()).to_pylist()
        is_lossless = True
        encodings = []
        for encode, token_bytes, sizes in zip(
            self._encoders, self._spellings, self.token_sizes
        ):
            id_lists = encode(texts)
            counts = np.fromiter(map(len, id_lists), np.int64)
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32, counts.sum())
            byte_offsets = np.r_[0, np.cumsum(sizes[ids])][np.r_[0, np.cumsum(counts)]]
            decoded = binary_array(
                concat_bytes(token_bytes.take(ids)), np.diff(byte_offsets)
            )
            is_lossless &= pc.equal(decoded, phrases).to_numpy(zero_copy_only=False)
            encodings.append((ids, counts))

        word_is_lossless = is_lossless[np.cumsum(is_phrase_end) - is_phrase_end]
        is_resolved = word_is_lossless | (words_per_phrase == 1)
        lossless_ends = np.cumsum(np.diff(ends, prepend=0) * word_is_lossless)[
            is_resolved
        ]
        for i, (ids, counts) in enumerate(encodings):
            ids = ids[is_lossless.repeat(counts)]
            token_ends = np.searchsorted(
                np.cumsum(self.token_sizes[i][ids]), lossless_ends, "right"
            )
            self._offsets[i] = np.r_[self._offsets[i], len(self._ids[i]) + token_ends]
            self._ids[i] = np.r_[self._ids[i], ids]
            self._memo_bytes += ids.nbytes
        self._memo_bytes += len(text) + _CACHE_ENTRY_OVERHEAD * len(words)
        return is_resolved


def _find_word_boundaries(text: np.ndarray) -> np.ndarray:
    """Flag the spaces whose preceding character cannot be whitespace to any tokenizer.

    The check is conservative: in UTF-8, non-ASCII whitespace and SPACE_MARKER all start with byte
    C2, E1, E2 or E3, so every character with one of those lead bytes is excluded.
    """
    is_boundary = np.r_[text == 0x20, False]
    is_boundary[1:] &= text > 0x20
    is_boundary[2:] &= text[:-1] != 0xC2
    is_boundary[3:] &= (text[:-2] < 0xE1) | (text[:-2] > 0xE3)
    return is_boundary
