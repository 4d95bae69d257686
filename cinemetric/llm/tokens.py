"""Token ids of public tokenizers inside Spark tasks.

The vocabulary file is read once where the job starts and travels with it, so that executors need
no local copy.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

#: How the byte-level vocabulary cuts a text before merging bytes.
PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s(?!\S))++|\s"""
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{1000,}(?:(?=[^\S\x1c-\x1f])|\Z))")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Visible signs stand for themselves; the others follow from letter 256 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(seen)))}


class ByteLevel:
    """A byte-level BPE vocabulary (JSON), whose merges must be listed in the order of their ids.

    ``spelt`` holds the bytes of every id.
    """

    def __init__(self, content: bytes):
        model, letters = json.loads(content), byte_of_letter()
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        vocabulary = model["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if token not in self.special}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["model"]["merges"]]
        if (ids := [vocabulary[token] for token in merged]) != sorted(ids):
            raise ValueError("the merges of this vocabulary are not in the order of their ids")
        spelt = {k: token for token, k in ranks.items()} | {k: token.encode() for token, k in self.special.items()}
        self.spelt = [spelt.get(k, b"") for k in range(max(spelt) + 1)]
        self.encoding = tiktoken.Encoding("text", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=self.special)
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of a text; with ``special``, special tokens' strings in it become their ids."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            # Very long white space exceeds the pattern's stack. It is one piece, but for its last sign before a word.
            if special:
                parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
                found = [[self.special[part]] if k % 2 else self.ids(part) for k, part in enumerate(parts)]
            else:
                parts = LONG_SPACE.split(text)
                if len(parts) == 1:
                    raise
                found = [self.spaces.encode_to_numpy(part) if k % 2 else self.ids(part) for k, part in enumerate(parts)]
            return np.concatenate(found).astype(np.uint32)


#: An encoder for the content of a vocabulary file, kept between the tasks of a Python worker.
byte_level = lru_cache(maxsize=2)(ByteLevel)


@lru_cache(maxsize=2)
def pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The encoder of a SentencePiece model, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model, [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
                   else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]
