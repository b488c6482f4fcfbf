"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The vocabulary's one added token; its id follows those of the pieces.
END_OF_TEXT = "<|endoftext|>"
# The encoder's pattern gives up on a million white-space characters in a row.
# Such a run is one unit but for its last character, so it is encoded apart.
LONG_TEXT = 500_000
LONG_GAP = re.compile(f"([{SPACE}]{{1000,}}(?![^{SPACE}]))")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def tokenizer(definition: bytes, pattern: str = PATTERN):
    from tiktoken import Encoding

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, definition.splitlines())}
    return Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, definition: bytes) -> np.ndarray:
    """The ids of ``text`` as little-endian 32-bit numbers."""
    split = tokenizer(definition)
    if len(text) < LONG_TEXT:
        return split.encode_to_numpy(text).astype("<u4", copy=False)
    whole = tokenizer(definition, r"\s+")
    parts = [(whole if i % 2 else split).encode_to_numpy(part) for i, part in enumerate(LONG_GAP.split(text))]
    return np.concatenate(parts).astype("<u4", copy=False)


def document_ids(text: str, definition: bytes) -> np.ndarray:
    """As ``token_ids``, but with the added token's own id where ``text`` names
    it. Conversations don't use this: a turn must not be able to write it."""
    first, *others = text.split(END_OF_TEXT)
    parts = [token_ids(first, definition)]
    for other in others:
        parts += [np.array([tokenizer(definition).max_token_value + 1], dtype="<u4"), token_ids(other, definition)]
    return np.concatenate(parts) if others else parts[0]


def text_from(ids: np.ndarray, definition: bytes) -> str:
    """The text that ``ids`` stand for."""
    return tokenizer(definition).decode(ids.tolist())
