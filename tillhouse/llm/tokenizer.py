"""Tokenize texts with a `tokenizers` tokenizer file, encoding each distinct word only once.

Byte-level BPE tokenizers pre-tokenize a text with a regex and never merge across those splits. Some
splits can be proven from the neighbouring characters alone. Splitting a text there produces the
same ids as encoding it whole, so ids can be cached per segment, which is usually a single word.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Sequence, Sized
from functools import cached_property, reduce
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    flatten_list_array,
)
from tillhouse.llm.texts import SPACE, Texts

# The configs for which `find_stable_boundaries` is proven correct: the byte-level pattern on raw
# text, or a pattern of words, digits and punctuation on NFC-normalized, lower-cased text.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RAW_TEXT_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
_LOWER_CASE_WORDS_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}

# Neither pattern splits a segment that matches this, and NFC normalization leaves it unchanged.
_LATIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_NEWLINE = ord("\n")
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

ID_BYTES = 4

# A slot takes about 50 bytes in every Python worker.
CACHE_SLOTS = 2**18

_CACHED_BYTES = 24
_CACHED_IDS = 10


class TokenIds(NamedTuple):
    """Token ids for a batch of texts, stored as one flat array (`ids`) with offsets (`bounds`)."""

    ids: np.ndarray
    bounds: np.ndarray

    def terminated(self, end_id: int) -> TokenIds:
        """Append `end_id` to each text's ids."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return TokenIds(ids, self.bounds + np.arange(len(self.bounds)))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.ids)

    def to_binary(self) -> pa.Array:
        """Serialize each text's ids as little-endian unsigned 32-bit integers."""
        return Texts(
            self.ids.astype("<u4").view(np.uint8), ID_BYTES * self.bounds
        ).to_arrow()


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_encoder(
    spark: SparkSession, path: str, cache_slots: int = CACHE_SLOTS
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer to the executors. Tasks call the result to get their `Encoder`.

    A worker reuses the encoder and its cache until it runs a task that does not use the broadcast.
    """
    encoder = Encoder(Path(path).read_text(encoding="utf-8"), cache_slots)
    broadcast = spark.sparkContext.broadcast(encoder)
    return lambda: broadcast.value


def find_stable_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets in UTF-8 text where the pre-tokenizer patterns split in any context.

    These are where a space or line feed follows non-whitespace, where an ASCII letter follows such
    a line feed, and where non-letter ASCII follows a Latin letter. No alternative in the patterns
    matches across these offsets. There is no lookbehind, and the only lookahead affects just runs
    of multiple spaces, so each side is split independently of the other.
    """
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_letter_end = is_letter.copy()
    # The two-byte characters U+00C0 to U+00FF are all letters, except for U+00D7 and U+00F7.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    is_newline = data == _NEWLINE
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_newline[1:] | (data[1:] == SPACE)) & (data[:-1] > SPACE)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data[:-1] >= 128)) + 1
    suffixes = data[multibyte_ends - 2].astype(np.int64) << 8 | data[multibyte_ends - 1]
    is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[1:] |= is_boundary[:-1] & is_newline[:-1] & is_letter[1:]
    # Special tokens such as <|endoftext|> must not be split.
    is_boundary[1:] |= (
        is_letter_end[:-1] & ~is_letter[1:] & (data[1:] < 128) & (data[1:] != ord("|"))
    )
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Attributes:
        can_cut: whether `find_stable_boundaries` is valid for this tokenizer. If not, texts are
            encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, cache_slots: int = CACHE_SLOTS) -> None:
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(tokenizer_json)
        split_config = {name: config[name] for name in _RAW_TEXT_CONFIG}
        self.can_cut = (
            split_config in (_RAW_TEXT_CONFIG, _LOWER_CASE_WORDS_CONFIG)
            and not config["model"].get("dropout")
            and all(map(_is_split_safe, config["added_tokens"]))
        )
        self._lower_case = split_config == _LOWER_CASE_WORDS_CONFIG
        self._cache_slots = cache_slots
        self._id_type = np.min_scalar_type(max(self.library.get_vocab().values()))

    @cached_property
    def _cache(self) -> _TokenCache:
        return _TokenCache(self._cache_slots, self._id_type)

    def encode(self, texts: Texts) -> TokenIds:
        if not self.can_cut:
            return self._encode_whole(texts)
        is_boundary = np.zeros(len(texts.symbols) + 1, bool)
        is_boundary[find_stable_boundaries(texts.symbols)] = is_boundary[
            texts.bounds
        ] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = Texts(texts.symbols, segment_bounds).to_arrow().dictionary_encode()
        segment_tokens = self._cache.look_up(
            Texts.of(segments.dictionary), self._encode_stretches
        )
        ids, bounds = flatten_list_array(
            segment_tokens.to_arrow().take(segments.indices)
        )
        return TokenIds(
            ids.to_numpy(), bounds[np.searchsorted(segment_bounds, texts.bounds)]
        )

    def _encode_whole(self, texts: Texts) -> TokenIds:
        strings = (text.decode(errors="replace") for text in texts)
        encoded = [
            self.library.encode(text, add_special_tokens=False).ids for text in strings
        ]
        return _flatten(encoded, chain.from_iterable(encoded))

    def _encode_stretches(self, segments: Texts) -> TokenIds:
        """Encode segments, passing Latin words directly to the model, which is 4x faster."""
        strings = segments.to_arrow().view(pa.large_string())
        is_word = pc.match_substring_regex(strings, f"^{_LATIN_WORD}$")
        lines = Texts.of(strings.filter(is_word)).terminated(_NEWLINE).symbols.tobytes()
        if self._lower_case:
            lines = lines.decode().lower().replace(" ", "").encode()
        mapped_words = codecs.charmap_decode(lines, "strict", _BYTE_TO_UNICODE)[
            0
        ].split(_BYTE_TO_UNICODE[_NEWLINE])
        word_tokens = list(map(self.library.model.tokenize, mapped_words[:-1]))
        word_ids = _flatten(
            word_tokens, map(attrgetter("id"), chain.from_iterable(word_tokens))
        )
        other_ids = self._encode_whole(Texts.of(strings.filter(pc.invert(is_word))))

        inverse_idx = pc.sort_indices(pc.sort_indices(is_word))
        ids, bounds = flatten_list_array(
            pa.concat_arrays([other_ids.to_arrow(), word_ids.to_arrow()]).take(
                inverse_idx
            )
        )
        return TokenIds(ids.to_numpy(), bounds)


def _flatten(encoded: Sequence[Sized], ids: Iterable[int]) -> TokenIds:
    bounds = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return TokenIds(np.fromiter(ids, np.int32, bounds[-1]), bounds)


def _is_split_safe(added_token: dict) -> bool:
    """Return whether an added token matches the same way in a segment as in the whole text."""
    content = added_token["content"]
    return not (
        any(
            added_token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or content.isspace()
        or re.fullmatch(_LATIN_WORD, content)
        or len(find_stable_boundaries(np.frombuffer(content.encode(), np.uint8)))
    )


class _TokenCache:
    """Fixed-size, direct-mapped cache of ids for short segments. Collisions evict the old entry."""

    def __init__(self, n_slots: int, id_type: np.dtype) -> None:
        entry_fields = [
            ("key", np.uint64, _CACHED_BYTES // 8),
            ("ids", id_type, _CACHED_IDS),
            ("length", np.uint8),
            ("count", np.uint8),
        ]
        self._entries = np.zeros(n_slots, np.dtype(entry_fields, align=True))

    def look_up(self, segments: Texts, encode: Callable[[Texts], TokenIds]) -> TokenIds:
        """Return the token ids of distinct segments, encoding and caching the misses."""
        starts = segments.bounds[:-1]
        lengths = np.diff(segments.bounds)
        key = [
            segments.numbers(starts + np.minimum(offset, lengths), lengths - offset)
            for offset in range(0, _CACHED_BYTES, 8)
        ]
        hashes = mix64(reduce(lambda acc, part: acc * GOLDEN_RATIO_64 + part, key))
        slots = (hashes % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        is_hit = entries["length"] == lengths
        for cached_part, part in zip(entries["key"].T, key, strict=True):
            is_hit &= cached_part == part
        misses = np.flatnonzero(~is_hit)

        encoded_misses = encode(
            segments.slices(starts[misses], starts[misses] + lengths[misses])
        )
        counts = entries["count"] * is_hit.astype(np.int64)
        cached_ids = entries["ids"][_valid_id_mask(counts)]
        counts[misses] = np.diff(encoded_misses.bounds)
        bounds = lengths_to_offsets(counts)
        from_cache = np.repeat(is_hit, counts)
        ids = np.empty(bounds[-1], np.int32)
        ids[from_cache], ids[~from_cache] = cached_ids, encoded_misses.ids

        misses = misses[
            (lengths[misses] <= _CACHED_BYTES) & (counts[misses] <= _CACHED_IDS)
        ]
        entries = np.zeros(len(misses), self._entries.dtype)
        entries["key"] = np.column_stack([part[misses] for part in key])
        entries["ids"][_valid_id_mask(counts[misses])] = ids[
            concat_ranges(bounds[misses], counts[misses])
        ]
        entries["length"], entries["count"] = lengths[misses], counts[misses]
        self._entries.put(slots[misses], entries)
        return TokenIds(ids, bounds)


def _valid_id_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the populated id positions in each cache entry."""
    return np.tri(_CACHED_IDS + 1, _CACHED_IDS, -1, bool).take(counts, axis=0)
