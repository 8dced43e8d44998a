"""SentencePiece encoding with shared-prefix Viterbi search, and decoding.

Texts are pre-tokenized into words, each including its leading spaces. A task sorts its distinct
uncached words, which gives a depth-first traversal of their trie, and stores the best forward
score of each trie node on the current path. Only the characters after the prefix shared with the
previous word need to be processed. No shuffle is required.

Unigram model scores are log probabilities, so the highest-scoring path is the encoding. BPE scores
are merge ranks, for which that does not hold. However, a sequence of pieces is the BPE encoding
if and only if every adjacent pair is unchanged when re-encoded in isolation. For BPE models the
search allows only those transitions, so it also reproduces the model's own ids.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import filterfalse, pairwise
from operator import eq, indexOf
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.llm.batches import iter_chunk_slices, list_array, iter_text_chunks
from earnmark.llm.corpus import sanitize_utf8
from earnmark.llm.vocabularies import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10
# Per-task cache limits for words and Viterbi steps. Eviction costs time but never changes the ids.
WORD_CACHE_SIZE = 500_000
STEP_CACHE_SIZE = 200_000

# A trie node: its best forward score, the last piece on that best path, and the longest suffix of
# the text so far that is a prefix of some piece.
Node = tuple[float, str, str]


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback. Pieces use a literal space in place of the space marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    is_bpe: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
        path = path or resolve_tokenizer_path(DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(model.vocab_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " Aﬁ\t  "
        if model.normalize(probe).replace(SPACE_MARKER, " ") != " " + probe:
            raise ValueError(
                f"{path} rewrites texts, which could then not be decoded exactly"
            )
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so could not encode every text"
            )
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(
            ids, scores, byte_ids, is_bpe=all(map(float.is_integer, scores.values()))
        )


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as piece ids, without BOS or EOS tokens. Null or empty text gives an empty array.

    As in SentencePiece, the space marker U+2581 in the input is treated as a space. Invalid UTF-8
    is replaced with U+FFFD. Score ties go to the path whose last piece sorts last. Each text is
    loaded fully into memory. Rows are encoded independently, so duplicate rows get the same ids,
    empty input gives empty output, and other columns are ignored.
    """

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Segmenter(model).encode, iter_text_chunks(batches))

    return piece_ids(sanitize_utf8(text))


def encoded_length(text: Column, model: PieceModel) -> Column:
    """Count the ids that `encode` produces, without transferring them from Python to the JVM."""

    @F.arrow_udf("int")
    def piece_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            pc.list_value_length,
            map(Segmenter(model).encode, iter_text_chunks(batches)),
        )

    return piece_count(sanitize_utf8(text))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. Null and empty arrays decode to the empty string.

    Null, special and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _make_decoder(model)
        for batch in batches:
            yield from (
                decoder(batch[chunk])
                for chunk in iter_chunk_slices(pc.list_value_length(batch))
            )

    return decode_batches(ids.cast("array<int>"))


def encode_and_verify(text: Column, model: PieceModel) -> Column:
    """Return ``piece_ids`` and whether they round-trip through `decode`, treating null as empty."""

    @F.arrow_udf("struct<piece_ids: array<int>, decodes_exactly: boolean>")
    def verified_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(model)
        decoder = _make_decoder(model)
        for texts in iter_text_chunks(batches):
            ids = segmenter.encode(texts)
            round_trips = pc.equal(decoder(ids), texts.fill_null(""))
            yield pa.StructArray.from_arrays(
                [ids, round_trips], ["piece_ids", "decodes_exactly"]
            )

    return verified_ids(sanitize_utf8(text))


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    vocab_ids = pa.array([*model.ids.values(), *model.byte_ids], pa.int32())
    vocab_bytes = pa.array(
        [*map(str.encode, model.ids), *(bytes([byte]) for byte in range(256))]
    )

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        parts = vocab_bytes.take(pc.index_in(ids.flatten(), vocab_ids)).fill_null(b"")
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(list_array(parts, lengths), b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in joined]
        )

    return decode_ids


class Segmenter:
    """A per-task encoder that caches word segmentations."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._known: dict[str, bytes] = {}
        self._packed = {
            piece: array("i", [n]).tobytes() for piece, n in model.ids.items()
        }
        self._fallback_score = min(model.scores.values()) - FALLBACK_PENALTY
        # Caching bound methods would create a reference cycle, retaining a finished task's memory
        # in its worker.
        memoize = lru_cache(STEP_CACHE_SIZE)
        prefixes = {piece[:end] for piece in model.ids for end in range(len(piece) + 1)}
        self._arcs = memoize(partial(_match_suffix_pieces, model.scores, prefixes))
        self._may_follow = memoize(partial(_is_stable_pair, model.scores))
        self._joins = _build_byte_adjacency(model.ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._marked_words(texts)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        self._known.update(
            self.segment(filterfalse(self._known.__contains__, distinct_words))
        )
        packed = list(map(self._known.__getitem__, distinct_words))
        ids = np.frombuffer(b"".join(packed), np.int32)
        ids_by_word = list_array(
            ids, np.fromiter(map(len, packed), np.int64) // ids.itemsize
        )
        ordered_ids = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(word_offsets), ordered_ids.values
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words in order, with the offset of each text's first word and the end offset.

        Texts are split at boundaries that no piece can span, which also separates punctuation.
        """
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ").cast(pa.binary())
        prefixed = [b" " + text if text else b"" for text in normalized.to_pylist()]
        text_starts = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._joins[data[:-1], data[1:]]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        return words.dictionary_encode(), np.searchsorted(starts, text_starts)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its packed ids, traversing the word trie depth first."""
        previous, path = "", [(0.0, "", "")]
        for word in sorted(words):
            prefix_length = len(previous)
            if not word.startswith(previous):
                prefix_length = indexOf(map(eq, previous, word), False)
            del path[prefix_length + 1 :]
            for character in word[prefix_length:]:
                self._extend(path, character)
            yield word, self._trace_back(path)
            previous = word

    def _extend(self, path: list[Node], character: str) -> None:
        suffix, candidates = self._arcs(path[-1][2] + character)
        best = (-math.inf, "", suffix)
        for piece in candidates:
            score, previous_piece, _ = path[-len(piece)]
            node = (
                score + self._model.scores.get(piece, self._fallback_score),
                piece,
                suffix,
            )
            if not self._model.is_bpe:
                best = max(best, node)
            elif self._may_follow(previous_piece, piece):
                # The BPE encoding is unique, so no other transition into this node is valid.
                best = node
                break
        path.append(best)

    def _trace_back(self, path: list[Node]) -> bytes:
        parts, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            parts.append(self._packed.get(piece) or self._byte_fallback(piece))
            end -= len(piece)
        return b"".join(parts[::-1])

    def _byte_fallback(self, character: str) -> bytes:
        return array(
            "i", [self._model.byte_ids[byte] for byte in character.encode()]
        ).tobytes()


def _match_suffix_pieces(
    scores: dict[str, float], beginnings: set[str], text: str
) -> tuple[str, tuple[str, ...]]:
    """Return the longest suffix that prefixes a piece, and all suffix pieces, longest first.

    The last character always counts as a piece because of byte fallback.
    """
    suffixes = [text[start:] for start in range(len(text) + 1)]
    pieces = tuple(
        intern(suffix) for suffix in suffixes if suffix in scores or len(suffix) == 1
    )
    return intern(next(suffix for suffix in suffixes if suffix in beginnings)), pieces


def _is_stable_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether applying BPE merges to two pieces' characters reproduces the same pieces."""
    get_rank, parts = scores.get, list(left + right)
    ranks = [get_rank(a + b, -math.inf) for a, b in pairwise(parts)]
    while ranks and (best := max(ranks)) > -math.inf:
        i = ranks.index(best)
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        if i > 0:
            ranks[i - 1] = get_rank(parts[i - 1] + parts[i], -math.inf)
        if i < len(ranks):
            ranks[i] = get_rank(parts[i] + parts[i + 1], -math.inf)
    return parts == ([left, right] if left else [right])


def _build_byte_adjacency(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that can be adjacent within a piece or a character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        adjacency[pair] = True
    return adjacency
