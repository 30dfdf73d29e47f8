"""Fast encoding of whole texts with a byte-level tokenizer."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Spaces at which a text can be cut without changing its tokens: a token may start with a
#: space but never spans from a word into the white space after it.
SAFE_SPACE = re.compile(r"(?<=\S) ")
BLANK_BEFORE_SPACE = re.compile(r"\s ")
#: Encoded words kept per task process. The first ones stay, which include the frequent ones.
CACHE_WORDS = 1 << 19
#: Longer words, such as whole texts without spaces, are rare and would fill the memory.
LONGEST_KEPT = 32
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


class _Words(dict):
    """Token bytes by word, encoded when first asked for. ``lead`` goes before each word."""

    def __init__(self, encode, lead: str, tails: _Words | None = None):
        super().__init__()
        self.encode, self.lead, self.tails = encode, lead, tails

    def __missing__(self, word: str) -> bytes:
        if self.tails is not None:
            core = word.rstrip(PUNCTUATION)
            if core != word and core.isalpha() and "<" not in word:
                return self[core] + self.tails[word[len(core):]]  # letters and punctuation never share a token
        ids = self.encode(self.lead + word)
        if len(word) <= LONGEST_KEPT and len(self) < CACHE_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned integers with a ``tokenizers`` file.

    Gives exactly the ids of encoding each whole text without added special tokens. Where
    the tokenizer splits text as byte-level BPE does, texts are cut at safe spaces and every
    different word is encoded once per process; others are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        pre = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(pre, ByteLevel) and self.tokenizer.normalizer is None
                        and not pre.add_prefix_space and pre.use_regex)
        tails = _Words(self._whole, "")
        self.first, self.later = _Words(self._whole, "", tails), _Words(self._whole, " ", tails)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; none for NULL or an empty text."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        words = SAFE_SPACE.split(text) if BLANK_BEFORE_SPACE.search(text) else text.split(" ")
        if not words[0]:  # the text starts with a space, which belongs to the next word
            words = words[1:]
            return b"".join(map(self.later.__getitem__, words))
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))

    def count(self, text: str | None) -> int:
        """The number of ids of a text."""
        return len(self.encode(text)) // self.dtype.itemsize


@cache
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per process and file, so its words stay known over all tasks."""
    return TextEncoder(tokenizer_file)
