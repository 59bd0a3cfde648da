"""Encode batches of texts as token ids using a public tokenizer's vocabulary file.

Byte-level tokenizers split text into words with a fixed pattern and encode each word independently. Most words
repeat, so their token ids are cached. The output matches encoding the whole text with the vocabulary's own library.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from wardgate.errors import ConfigurationError
from wardgate.llm.arrays import lengths_to_offsets, list_array, utf8_buffers
from wardgate.llm.words import hash_byte_ranges

# Maps texts to a flat array of token ids and the offsets that delimit each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pre-tokenization pattern for byte-level tokenizers; rank files do not include it. Long whitespace runs are consumed
# in chunks, which gives the same matches without overflowing the regex stack on millions of characters.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{512}(?=\s\s))*\s+(?!\S)|\s+"

# Cannot occur within a word, because `_find_word_boundaries` splits between a visible character and a space.
_WORD_SEPARATOR = "~ ~"

_TABLE_BITS = 22
_MAX_CACHE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `.json` file for the `tokenizers` library, or of a `.tiktoken` rank file."""

    suffix: str
    content: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Read a vocabulary file from `directory` (default: TOKENIZER_DIR). Executors do not need the file."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name
        if path.suffix not in (".json", ".tiktoken") or not path.is_file():
            raise ConfigurationError(
                f"{path} is not a .json or .tiktoken vocabulary file"
            )
        return cls(path.suffix, path.read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        """Build an encoder that adds no special tokens and treats null texts as empty."""
        return (
            _json_encoder(self.content)
            if self.suffix == ".json"
            else _build_rank_encoder(self.content)
        )


def _json_encoder(content: str) -> Encoder:
    """Build an encoder from JSON, converting plain byte-level BPE to ranks, which encode several times faster."""
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        return _build_text_encoder(content)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    # The JSON format stores visible Latin-1 bytes unchanged and maps the rest, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 0x100))
    regular_tokens = {
        token: rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    return _WordEncoder(ranks, special_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that text is split only by `_SPLIT_PATTERN` and that ids after the 256 byte tokens follow merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_texts = [token["content"] for token in added_tokens]
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""))
        for merge in model.get("merges", [])
    ]
    return (
        (config["normalizer"], model["type"], model.get("dropout"))
        == (None, "BPE", None)
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and merge_ids == list(range(256, len(model["vocab"].keys() - added_texts)))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(
            _find_word_boundaries(*utf8_buffers(pa.array(added_texts, pa.string())))
        )
        == len(added_texts) + 1
    )


def _build_text_encoder(content: str) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.uint32(tokenizer.encode(text or "", add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    return encode


def _build_rank_encoder(content: str) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    return _WordEncoder(ranks, {})


class _WordEncoder:
    """Encodes word by word, caching token ids in a fixed-size table keyed by 64-bit word hash."""

    def __init__(self, ranks: dict[bytes, int], specials: dict[str, int]) -> None:
        import tiktoken

        self._divider = max(*ranks.values(), *specials.values()) + 1
        specials = {**specials, _WORD_SEPARATOR: self._divider}
        self._encoding = tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=specials,
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        utf8, text_bounds = utf8_buffers(texts)
        word_bounds = _find_word_boundaries(utf8, text_bounds)
        entries = self._entries(utf8, word_bounds)
        ids = self._ids.take(entries)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def _forget(self) -> None:
        """Reset the cache. Entry i is stored in `_hashes[i]` and `_ids[i]`; entry 0 is the empty-slot sentinel."""
        self._table = np.zeros(2**_TABLE_BITS, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def _entries(self, utf8: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's cache entry index, encoding and inserting the word on a cache miss."""
        hashes = hash_byte_ranges(utf8.tobytes() + bytes(8), bounds[:-1], bounds[1:])
        slots = (hashes >> (64 - _TABLE_BITS)).view(np.int64)
        entries = self._table[slots]
        misses = np.flatnonzero(self._hashes[entries] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._table[slots[misses]] = len(self._hashes) + inverse
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(utf8)
        )
        self._hashes = np.concatenate([self._hashes, new_hashes])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(words.take(misses[first_indices]))]
        )
        return entries

    def _encode(self, words: pa.Array) -> pa.ListArray:
        joined = _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        sep_indices = np.flatnonzero(ids == self._divider)
        return list_array(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )


def _find_word_boundaries(utf8: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where `_SPLIT_PATTERN` always splits, regardless of the wider context.

    These are: at text boundaries; before a space or newline that follows a visible character; after such a
    newline, if a visible character follows; and between an ASCII letter and a comma or period.
    """
    # Two-byte characters from U+00C0 onwards are never whitespace; longer characters can be.
    two_byte_lead = (utf8 >= 0xC3) & (utf8 <= 0xDF)
    visible = two_byte_lead | ((utf8 > ord(" ")) & (utf8 <= ord("~")))
    visible[1:] |= two_byte_lead[:-1]
    left, right = utf8[:-1] | 0x20, utf8[1:]
    line_end = visible[:-1] & (right == ord("\n"))
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = line_end | (visible[:-1] & (right == ord(" ")))
    is_boundary[2:-1] |= line_end[:-1] & visible[2:]
    is_boundary[1:-1] |= (
        (left >= ord("a"))
        & (left <= ord("z"))
        & ((right == ord(",")) | (right == ord(".")))
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
