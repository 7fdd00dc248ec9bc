"""Byte-level BPE encoder that produces the same ids as the ``tokenizers`` library, several times faster."""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm.common.arrays import sizes_to_bounds
from skyledger.llm.common.texts import get_utf8_buffers
from skyledger.llm.tokens.stretches import RaggedArray, encode_segments

# Regex used by the byte-level pre-tokeniser to split text into words.
_WORD_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)
# Possible UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class ByteBpe:
    """Tokenizer that stores its JSON definition so that executors do not need a copy of the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer file, which must be plain byte-level BPE with ids ascending in merge order."""
        definition = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(definition)):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        return cls(definition)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode full texts into token ids and per-text bounds. Special tokens are recognised but never added."""
        data, bounds = get_utf8_buffers(texts)
        return encode_segments(
            data, bounds, self._cuts(data, bounds), self._encode_distinct
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mark safe split points: a space or newline before an ordinary character always starts a word."""
        is_ordinary = np.ones(256, bool)
        is_ordinary[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._merger.special_tokens_set),
            ]
        ] = False
        ordinary_mask = np.append(is_ordinary[data], False)
        ordinary_mask[bounds] = False
        return ((data == 0x20) | (data == 0x0A)) & ordinary_mask[1:]

    def _encode_distinct(self, data: np.ndarray, bounds: np.ndarray) -> RaggedArray:
        """Encode distinct segments. Those starting at a split point are safe to concatenate into one encoder call."""
        chunk_offsets = bounds[~np.append(self._cuts(data, bounds), False)[bounds]]
        ids = np.concatenate(
            [
                self._encode_text(chunk.tobytes().decode())
                for chunk in np.split(data, chunk_offsets)
            ]
        )
        return ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)

    def _encode_text(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            return np.array(
                Tokenizer.from_str(self.definition)
                .encode(text, add_special_tokens=False)
                .ids,
                np.uint32,
            )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        config = json.loads(self.definition)
        code_points = count(0x100)
        byte_decoder = {
            byte if byte in _PRINTABLE_BYTES else next(code_points): byte
            for byte in range(256)
        }
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        ordinary = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in ordinary.items()
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(token)
                for token in self._merger.decode_tokens_bytes(
                    range(self._merger.n_vocab)
                )
            ]
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [
        config["normalizer"],
        config["truncation"],
        config["padding"],
        pre_tokenizer["add_prefix_space"],
    ]
    unsupported += [
        model[option]
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [
        character.isspace()
        for token in config["added_tokens"]
        for character in token["content"]
    ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported) and merged_ids == sorted(merged_ids)
