"""Encode text with a ``tokenizers`` definition, caching token ids per word when that gives identical results."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vitrine.llm.frames import binary_array, sizes_to_offsets, concat_ranges
from vitrine.llm.texts import flatten, is_space

_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 64
_WORD_END = "</w>"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Normalizers and split pattern of tokenizers that discard whitespace and process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Matches words that the normalizers above at most lowercase, and that the split pattern leaves intact.
_PLAIN_WORD = r"^[\t-\r ]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def _has_plain_added_tokens(definition: dict[str, Any]) -> bool:
    """Return True if no added token contains, strips or depends on a character at which texts are split."""
    return all(
        token["content"].isascii() for token in definition["added_tokens"]
    ) and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\n\v\f\r.,")
        for token in definition["added_tokens"]
    )


def _drops_white_space(definition: dict[str, Any]) -> bool:
    """Return True if the tokenizer's output depends only on a text's whitespace-delimited words."""
    normalizers = (definition["normalizer"] or {"normalizers": []}).get(
        "normalizers", [definition["normalizer"]]
    )
    first, *rest = (definition["pre_tokenizer"] or {}).get("pretokenizers") or [
        definition["pre_tokenizer"]
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first == _WORDWISE_SPLIT
        and all(step["type"] == "ByteLevel" for step in rest)
        and _has_plain_added_tokens(definition)
    )


def _marks_word_ends(definition: dict[str, Any]) -> bool:
    """Return True if plain words are lowercased, contain no added token, and get an end-of-word suffix."""
    model = definition["model"]
    pre_tokenizers = definition["pre_tokenizer"].get("pretokenizers", [])
    return (
        {"type": "Lowercase"} in (definition["normalizer"] or {}).get("normalizers", [])
        and model.get("end_of_word_suffix") == _WORD_END
        and all(
            character + _WORD_END in model["vocab"]
            for character in ByteLevel.alphabet()
        )
        and [step.get("use_regex", True) for step in pre_tokenizers[1:]] == [False]
        and not any(token["content"].isalpha() for token in definition["added_tokens"])
    )


def _splits_at_words(definition: dict[str, Any]) -> bool:
    """Return True if tokens have one character per byte and never span a split of the default ByteLevel regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and all(
            character in definition["model"]["vocab"]
            for character in ByteLevel.alphabet()
        )
        and _has_plain_added_tokens(definition)
    )


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        max_id = max(vocabulary.values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._definition = definition
        self._spells_bytes = _splits_at_words(config)
        self._by_words = self._spells_bytes or _drops_white_space(config)
        self._token_bytes = np.zeros(max_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._has_shortcut = _drops_white_space(config) and _marks_word_ends(config)
        self._ends_word = np.zeros(max_id + 1, bool)
        self._ends_word[list(vocabulary.values())] = [
            token.endswith(_WORD_END) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > 0x20
        added_token_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_token_lead_bytes]] = False
        self._tokenizers: dict[bool, Tokenizer] = {}
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        """Read a tokenizer definition once in the calling process. It is then serialised with the encoder."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, self.id_type)
        self._counts = np.zeros(0, np.int64)

    def _loaded(self, bare: bool = False) -> Tokenizer:
        """Return the lazily loaded tokenizer. The ``bare`` variant skips normalisation and splitting."""
        if bare not in self._tokenizers:
            # Spark already runs a task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = self._tokenizers[bare] = Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            if bare:
                tokenizer.normalizer, tokenizer.pre_tokenizer = (
                    None,
                    tokenizer.pre_tokenizer[1],
                )
        return self._tokenizers[bare]

    def _ids_in_a_row(self, words: pa.Array, bare: bool = False) -> np.ndarray:
        """Encode words as one flat sequence of token ids. This is fastest but loses the word boundaries."""
        encode = self._loaded(bare).encode_batch_fast
        ids = []
        for batch in batched(words.to_numpy(False), _WORDS_PER_CALL):
            ids += encode(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return np.array(ids, self.id_type)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            enc.ids
            for enc in self._loaded().encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain(*encoded), self.id_type), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts, inferring counts from token lengths or suffixes where possible."""
        words = words.cast(pa.string())
        if self._spells_bytes:
            ids = self._ids_in_a_row(words)
            return ids, np.diff(
                np.searchsorted(
                    sizes_to_offsets(self._token_bytes[ids]), flatten(words)[1]
                )
            )
        if not self._has_shortcut:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False)
        counts = np.zeros(len(words), np.int64)
        plain_ids = self._ids_in_a_row(
            pc.utf8_lower(pc.ascii_ltrim_whitespace(words.filter(is_plain))), bare=True
        )
        counts[is_plain] = np.diff(
            np.flatnonzero(self._ends_word[plain_ids]), prepend=-1
        )
        other_ids, counts[~is_plain] = self._encode_each(words.filter(~is_plain))
        ids = np.zeros(counts.sum(), self.id_type)
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, counts

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split points that no token spans: whitespace before a word, and a period or comma after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_space(data[:-1]))
        is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = True
        after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        # All characters from U+00C0 to U+00FF are letters, except the multiplication and division signs.
        after_letter[1:] |= (data[:-2] == 0xC3) & (data[1:-1] | 0x20 != 0xB7)
        is_boundary[1:-1] |= after_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        # Lookahead is invalid at a text's last byte, because the following byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, counts = self._encode_words(uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids, self._counts = np.append(self._ids, ids), np.append(
            self._counts, counts
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_words:
            return self._encode_each(texts)
        data, offsets = flatten(texts)
        boundaries = self._cuts(data, offsets)
        words = binary_array(data, np.diff(boundaries)).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        counts = self._counts[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._counts)[cache_indices], counts)
        ]
        return ids, np.diff(
            sizes_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )


def make_document_encoder(
    spark: SparkSession, encoder: TextEncoder, end_id: int
) -> Callable[[pa.Array], list[Any]]:
    """Build an executor-side function that maps texts to token counts and ids as bytes, each ending in ``end_id``."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_cache = spark.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> list[Any]:
        ids, counts = worker_cache.value.setdefault("encoder", encoder).encode(texts)
        return [
            counts + 1,
            binary_array(
                np.insert(ids, sizes_to_offsets(counts)[1:], end_id), counts + 1
            ),
        ]

    return encode
