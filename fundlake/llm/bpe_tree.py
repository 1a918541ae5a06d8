"""Byte-pair encoding of long unsplit text by tree concatenation, and decoding.

A text is halved anywhere, down to leaves of bounded length, and each leaf is encoded
by itself. Around each join, the tokens of a window are replaced by those of its
text encoded anew; the window grows on both sides to the next white space, which
no token crosses, so there the halves agree.

A long run without white space is one piece to the merges. It is halved too, the leaves are encoded together,
and the halves are joined bottom-up: the tokens around a join are encoded again
in a growing window until the window's tokens and their neighbours on both sides
agree. A token sequence in which every neighbouring pair encodes to itself is
the encoding of the whole, so the result is exact.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlake.llm.common import slices
from fundlake.llm.encoding import WORD_TOKENIZER, WordEncoder, load_tokenizer, tokenizer_path, word_encoder

#: Characters of a leaf. Pieces up to this length are encoded whole.
LEAF = 64

#: Characters of a leaf of text.
SPAN = 1024

END = "</w>"


class TreeEncoder:
    """Encodes pieces (runs that the vocabulary's splitter leaves whole)."""

    def __init__(self, name: str, leaf: int = LEAF):
        from tokenizers import models

        self.leaf = leaf
        self.tokenizer = load_tokenizer(name)
        with open(tokenizer_path(name), encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids = model["vocab"]
        self.inside = models.BPE(self.ids, merges)
        self.closing = models.BPE(self.ids, merges, end_of_word_suffix=END)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def tokens(self, text: str, last: bool) -> list[str]:
        """``last``: the text ends its piece, so its last token carries the end mark."""
        return [t.value for t in (self.closing if last else self.inside).tokenize(text)]

    def agree(self, left: str, right: str, last: bool) -> bool:
        return self.tokens(left + right.removesuffix(END), last) == [left, right]

    def join(self, left: list[str], right: list[str], last: bool) -> list[str]:
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            ends = last and b == len(right)
            middle = self.tokens("".join(left[a:] + right[:b]).removesuffix(END if ends else ""), ends)
            before = a == 0 or self.agree(left[a - 1], middle[0], ends and len(middle) == 1)
            after = b == len(right) or self.agree(middle[-1], right[b], last and b == len(right) - 1)
            if before and after:
                return left[:a] + middle + right[b:]
            width *= 2

    def piece(self, text: str) -> list[int]:
        parts = [text[i : i + self.leaf] for i in range(0, len(text), self.leaf)]
        level = [self.tokens(p, i == len(parts) - 1) for i, p in enumerate(parts)]
        while len(level) > 1:
            pairs = [
                self.join(level[i], level[i + 1], i + 2 == len(level)) for i in range(0, len(level) - 1, 2)
            ]
            level = pairs + level[2 * len(pairs) :]
        return [self.ids[t] for t in level[0]]

    def encode(self, word: str) -> list[int]:
        """Ids of any text: its special tokens, and its pieces in a row."""
        ids = []
        for part in self.cut.split(word):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.piece(piece)
        return ids


@lru_cache(maxsize=2)
def tree_encoder(name: str, leaf: int) -> TreeEncoder:
    return TreeEncoder(name, leaf)


def encode_halves(texts: list[str], words: WordEncoder, span: int, longest: int) -> list[bytes]:
    """Ids of texts whose runs without white space have at most ``longest``
    characters, joined from leaves of at most ``span``."""
    leaves, windows, shape = [], [], []
    touching = re.compile(r"[\S\x1c-\x1f]*")
    for text in texts:
        parts = [text]
        while len(parts[-1]) > span:
            parts = [half for p in parts for half in (p[: len(p) // 2], p[len(p) // 2 :])]
        shape.append(len(parts))
        leaves += parts
        for left, right in zip(parts, parts[1:]):
            before = touching.match(left[: -longest - 1 : -1])[0][::-1]
            after = touching.match(right[:longest])[0]
            windows += [before, after, before + after] if before and after else ["", "", ""]
    made, anew = iter(words.encode(leaves)), iter(words.encode(windows))
    out = []
    for count in shape:
        ids = [next(made)]
        for _ in range(count - 1):
            before, after, window = next(anew), next(anew), next(anew)
            ids[-1] = ids[-1][: len(ids[-1]) - len(before)]
            ids += [window, next(made)[len(after) :]]
        out.append(b"".join(ids))
    return out


def encode_texts(
    texts: list[str], tokenizer: str = WORD_TOKENIZER, leaf: int = LEAF, span: int = SPAN
) -> list[np.ndarray]:
    """Ids of whole texts. Runs without white space that are longer than ``leaf``
    are joined from leaves of that length, the text between them from leaves of ``span``."""
    # Python takes the four separators for white space, the tokenizer doesn't.
    long_run = re.compile(r"[\S\x1c-\x1f]{%d,}" % (leaf + 1))
    plain, order = [], []
    for text in texts:
        parts, at = [], 0
        for m in long_run.finditer(text):
            parts += [(False, len(plain)), (True, m[0])]
            plain.append(text[at : m.start()])
            at = m.end()
        parts.append((False, len(plain)))
        plain.append(text[at:])
        order.append(parts)
    # A leaf longer than any run holds one end of a run at most.
    made = [np.frombuffer(b, "<u4") for b in encode_halves(plain, word_encoder(tokenizer, False), max(span, 2 * leaf + 2), leaf)]
    tree = tree_encoder(tokenizer, leaf) if len(plain) > len(texts) else None
    return [
        np.concatenate([np.array(tree.encode(x), "<u4") if long else made[x] for long, x in parts])
        if len(parts) > 1 else made[parts[0][1]]
        for parts in order
    ]


def round_trip_digest(docs: DataFrame, tokenizer: str = WORD_TOKENIZER, leaf: int = LEAF) -> DataFrame:
    """Encode and decode ``text`` of every row: the number of ids, a hash of the
    ids and a hash of the decoded text.

    A NULL text counts as empty, and an empty one has no ids and decodes to an
    empty text. Repeated rows each give a row; other columns aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_tokenizer(tokenizer).decode_batch
        for whole in batches:
            for batch in slices(whole, 1, 2 << 20):
                ids = [x.tolist() for x in encode_texts([t or "" for t in batch.column(1).to_pylist()], tokenizer, leaf)]
                texts = decode(ids, skip_special_tokens=False)
                rows = [
                    [len(x) for x in ids],
                    [hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids],
                    [hashlib.sha256(t.encode()).hexdigest() for t in texts],
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, rows)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
