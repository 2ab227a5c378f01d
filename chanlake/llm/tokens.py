"""Token ids of whole texts for a byte-level BPE vocabulary, as little-endian uint32 bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's rank file splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Callable[[str], bytes]:
    """The encoding function of the tokenizer file ``tokenizer`` (``<name>.json``).

    Merging always starts anew at a single space before a visible character, so a text
    is encoded word by word and repeated words are looked up. ``<name>.tiktoken`` beside
    the file holds the same vocabulary as ranks. Texts with wider gaps or with a special
    token's name go through the tokenizer itself. One encoder serves all tasks of a
    Python worker.
    """
    whole = Tokenizer.from_file(tokenizer)
    names = [re.escape(t.content) for t in whole.get_added_tokens_decoder().values()]
    unsafe = re.compile("|".join([r" (?:\s|$)", *names]))
    with open(os.path.splitext(tokenizer)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                               special_tokens={})._core_bpe.encode_ordinary
    as_bytes = lambda ids: np.array(ids, "<u4").tobytes()

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = as_bytes(encode(" " + word))
            if len(self) < CACHED_WORDS:
                self[word] = ids
            return ids

    words = Words()

    def run(text: str) -> bytes:
        if unsafe.search(text):
            return as_bytes(whole.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        return as_bytes(encode(first)) + b"".join(map(words.__getitem__, rest))
    return run
