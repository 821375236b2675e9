"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shardlearn.functions.arrow import to_vector
from shardlearn.llm.text import (
    BLOCK_SIZE,
    Texts,
    is_space,
    lengths_to_offsets,
    concat_ranges,
)

# Bytes of text encoded per chunk, and the limits of each worker's word cache in entries and bytes.
ENCODING_BYTES = 2**22
REMEMBERED_WORDS, REMEMBERED_BYTES = 2**19, 2**23
WORDS_PER_CALL = 4096

# Pre-tokenizer patterns that, like the byte-level pattern, start a new token at every `_find_word_boundaries` offset.
WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
# Non-ASCII characters that a pattern may match as whitespace.
WIDE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200C))
)
# Words made of these letters (Latin, Greek and Cyrillic) are normalised per character, which is much faster.
PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x386, 0x460)]))
)


def tokenizer_path(name: str) -> str:
    """Return ``name`` unchanged if it includes a directory, otherwise resolve it against ``TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def _get_pipeline_steps(part: dict | None, steps_key: str) -> list[dict]:
    return [] if part is None else part.get(steps_key, [part])


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to produce the same ids as encoding the full text."""

    def preserves_word_boundaries(step: dict) -> bool:
        collapses_whitespace = step["type"] == "Replace" and (
            step["pattern"],
            step["content"],
        ) == ({"Regex": r"\s+"}, " ")
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"].get("Regex") in WORD_PATTERNS
                and step["invert"]
                and step["behavior"] == "Removed"
            )
        return is_byte_level(step) and step.get("use_regex", True)

    def is_compatible_added_token(token: dict) -> bool:
        n_words = (
            len(_find_word_boundaries(Texts.of(pa.array([f"a{token['content']}"])))) - 1
        )
        is_alphabetic = token["content"].isalpha()
        return n_words == 1 and not (
            is_alphabetic or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizers = _get_pipeline_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        any(map(splits_words, pre_tokenizers[:1]))
        and all(map(is_byte_level, pre_tokenizers[1:]))
        and all(
            map(
                preserves_word_boundaries,
                _get_pipeline_steps(config.get("normalizer"), "normalizers"),
            )
        )
        and all(map(is_compatible_added_token, config.get("added_tokens", [])))
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets that split the texts before each whitespace run and between a letter and a comma or period."""
    data = texts.data
    is_whitespace = is_space(texts.data)
    is_visible = data > 0x20
    is_space_suffix = np.zeros((256, 256), bool)
    is_space_suffix[tuple(zip(*(space.encode()[-2:] for space in WIDE_SPACES)))] = True
    multibyte_ends = np.flatnonzero((data[:-1] >= 0x80) & is_whitespace[1:])
    is_visible[multibyte_ends] = ~is_space_suffix[
        data[multibyte_ends - 1], data[multibyte_ends]
    ]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encode documents using a tokenizer file, appending ``end_id`` to each. No other special token is added.

    The file is read on the driver. Broadcast the encoder so that each worker reuses its word cache across tasks.
    With ``plain_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, end_id: int, plain_text: bool = False):
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self.plain_text = plain_text
        self.by_word = _supports_per_word_encoding(json.loads(self.definition))
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._known = (
            pa.array([], pa.large_string()),
            np.empty(0, self.dtype),
            np.zeros(1, np.int64),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.plain_text
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from plain letters within a word, and a leading space, to the tokenizer model's input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        pieces_by_code = {
            ord(letter): pre_tokenize(f"a{letter}a") for letter in PLAIN_LETTERS
        }
        return {
            code: pieces[0][1:-1]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        } | {ord(" "): pre_tokenize(" a")[0][:-1]}

    def _ids_of_texts(self, texts: pa.Array) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]

    def _ids_of_words(self, words: pa.Array) -> list[list[int]]:
        """Encode words, passing those made of plain letters directly to the tokenizer model as a fast path."""
        translation_table = self._spelling
        tokenize = self._tokenizer.model.tokenize
        is_plain = pc.match_substring_regex(
            words, f"^ ?[{''.join(map(chr, translation_table)).strip()}]+$"
        )
        fallback_ids = iter(self._ids_of_texts(words.filter(pc.invert(is_plain))))
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(to_vector(words), to_vector(is_plain).tolist())
        ]

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of ``words``, which must start with the cached words.

        New words are cached in first-seen order until the cache is full.
        """
        cached_words, cached_ids, cached_offsets = self._known
        encode_fn = self._ids_of_words if self.by_word else self._ids_of_texts
        ids = [cached_ids]
        lengths = [np.diff(cached_offsets)]
        for start in range(len(cached_words), len(words), WORDS_PER_CALL):
            encoded = encode_fn(words.slice(start, WORDS_PER_CALL))
            ids.append(np.fromiter(chain.from_iterable(encoded), self.dtype))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        ids = np.concatenate(ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        n_cached = min(REMEMBERED_WORDS, int(Texts.of(words).row_of(REMEMBERED_BYTES)))
        self._known = (
            words.slice(0, n_cached),
            ids[: offsets[n_cached]],
            offsets[: n_cached + 1],
        )
        return ids, offsets

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the offsets of the texts."""
        texts = Texts.of(column)
        cached_words = self._known[0]
        boundaries = (
            _find_word_boundaries(texts) if self.by_word else np.unique(texts.offsets)
        )
        dict_encoded = pa.concat_arrays(
            [cached_words, Texts(texts.data, boundaries).to_arrow()]
        ).dictionary_encode()
        word_ids, word_offsets = self._learn(dict_encoded.dictionary)
        codes = to_vector(dict_encoded.indices)[len(cached_words) :]
        token_offsets = lengths_to_offsets(np.diff(word_offsets)[codes])
        ids = np.empty(token_offsets[-1], self.dtype)
        for start in range(0, len(codes), BLOCK_SIZE):
            block = token_offsets[start : start + BLOCK_SIZE + 1]
            ids[block[0] : block[-1]] = word_ids[
                concat_ranges(
                    word_offsets[codes[start : start + BLOCK_SIZE]], np.diff(block)
                )
            ]
        offsets = token_offsets[np.searchsorted(boundaries, texts.offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and return the slices as a binary column."""
    return Texts(ids.view(np.uint8), offsets.astype(np.int64) * ids.itemsize).to_arrow(
        pa.large_binary()
    )
