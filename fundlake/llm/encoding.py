"""Fast exact encoding with the tokenizers library.

Both supported vocabularies split text at white space before merging, so the
ids of a text are the ids of its words in a row. A task keeps the ids of words
it has met; only new words go through the library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

#: A worker sets its words aside at this number, and forgets those that it
#: doesn't meet again before the next time; about 200 MB in all.
KEPT_WORDS = 500_000

#: Longer words (or texts that can't be split) aren't kept.
LONG_WORD = 100

# A word of letters and digits followed by ASCII punctuation (no apostrophe,
# which may start a contraction) always splits between the two.
_TAIL = re.compile(r"( ?[^\W_]+)([!-&(-/:-@\[-^`{-~]+)")
# Characters that Python's split() takes for white space and the tokenizers don't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# A space before more white space, or at the end, doesn't start a byte-level word.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")

# Letters before this one are in composed form and have simple lower case, but for İ.
_PLAIN_BELOW = "\u0250"

# Byte-level vocabularies write each byte as a character: visible Latin-1
# characters as themselves, the others in a row from U+0100.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SPACE = chr(_BYTE_CHARS[0x20])


def tokenizer_path(name: str) -> str:
    """``name`` as a path, or else a file of the folder in ``TOKENIZER_DIR``.
    Tasks resolve it themselves, as each machine may keep the files elsewhere."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(name: str):
    # Spark runs a task per core; more threads inside each would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Packed ids by word. A word is encoded when it is first looked up, and kept unless it is long."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        made = self.make(word)
        if len(word) <= LONG_WORD:
            self[word] = made
        return made


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes.

    ``spaced``: the vocabulary is byte-level and keeps the space before a word
    as part of it; otherwise white space is dropped.
    """

    def __init__(self, name: str, spaced: bool):
        self.tokenizer = load_tokenizer(name)
        # A model of its own, whose cache is off: it gets each word once.
        self.model = type(self.tokenizer).from_file(tokenizer_path(name)).model
        self.model._resize_cache(0)
        self.spaced = spaced
        self.known = WordIds(self.word_ids)
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if not self.spaced:
            return [text] if any(c in text for c in _SEPARATORS) else text.split()
        if _LOOSE_SPACE.search(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def library_ids(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def letters_ids(self, word: str) -> bytes:
        """Ids of a word of plain letters. It is one piece, so the library's model
        takes it directly, without the cost of normalizing and splitting."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        elif self.spaced:
            word = word.replace(" ", _SPACE)
        return _pack_ids([t.id for t in self.model.tokenize(word)])

    def word_ids(self, word: str) -> bytes:
        """Ids of a word that isn't among the known ones."""
        if word in self.older:
            return self.older[word]
        letters = word[1:] if self.spaced and word[:1] == " " else word
        if not letters.isalpha():
            parts = _TAIL.fullmatch(word)
            return self.known[parts[1]] + self.known[parts[2]] if parts else self.library_ids(word)
        if not letters.isascii() and (max(letters) >= _PLAIN_BELOW or "İ" in letters):
            return self.library_ids(word)
        lower = word if self.spaced else word.lower()
        return self.letters_ids(word) if lower == word else self.known[lower]

    def encode(self, texts: list[str]) -> list[bytes]:
        made = []
        for text in texts:
            if len(self.known) > KEPT_WORDS:
                self.older, self.known = self.known, WordIds(self.word_ids)
            made.append(b"".join(map(self.known.__getitem__, self.split(text))))
        return made


@lru_cache(maxsize=4)
def word_encoder(name: str, spaced: bool) -> WordEncoder:
    """The worker's encoder, kept between batches and tasks."""
    return WordEncoder(name, spaced)
