"""Token ids of texts by a BPE tokenizer with word ends.

Such a tokenizer drops white space and merges inside words only, so a text's
ids are those of its blank-separated words, one after the other.  Most words
of a corpus recur, hence the ids of recent words are kept in a table of fixed
size.  New words are split by the tokenizer's own rule and merged many at a
time by tiktoken with the tokenizer's vocabulary; words with unusual
characters go through the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tablelab.llm.words import Chunk, chunks

# Text of letters in composed form that have one lower-case form.
PLAIN = re.compile(r"[\n!-~¡-įı-ɏ]*")
# The tokenizer's pieces of such text: short forms, letters, single digits, other signs.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
TABLE_BITS = 20
STORED_IDS = 1 << 22

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """``description`` is the JSON text of a byte-level BPE whose normalizer lower-cases
    and whose vocabulary marks word ends with ``</w>``."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(description)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write each byte as a printable character.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        others = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        # Pieces hold no blank, so a blank can stand for the end of a word.
        ranks = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            ranks[bytes([byte[c] for c in word]) + b" " * (word != token)] = number
        self.line_end = ranks[b"\n"]
        self.merges = tiktoken.Encoding("pieces", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        """Ids of the word with hash ``h``: ``length[slot]`` of them from ``start[slot]``, if ``word[slot] == h``."""
        self.word = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.start = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        self.length = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        self.ids, self.used = np.empty(STORED_IDS, dtype=np.uint32), 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``first, ids, bounds`` for some rows at a time; row ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``.

        A null text has no ids.
        """
        for chunk in chunks(texts):
            slots = (chunk.words >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            lengths, starts = self.length[slots], self.start[slots]
            store = self.ids
            new = np.flatnonzero(self.word[slots] != chunk.words)
            if new.size:
                hashes, first, which = np.unique(chunk.words[new], return_index=True, return_inverse=True)
                ids, ends = self._encode_words(chunk, new[first])
                begins = np.concatenate([[0], ends[:-1]])
                base = self.used
                if base + ids.size > store.size:
                    # The table starts anew; what it held stays in ``store`` for this chunk.
                    store, base = np.concatenate([store, ids]), store.size
                    self._forget()
                starts[new], lengths[new] = (begins + base)[which], (ends - begins)[which]
                if ids.size <= self.ids.size:
                    at = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    self.ids[self.used : self.used + ids.size] = ids
                    self.word[at], self.start[at], self.length[at] = hashes, begins + self.used, ends - begins
                    self.used += ids.size
            bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            places = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
            yield chunk.first, store[places], bounds[chunk.bounds]

    def _encode_words(self, chunk: Chunk, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words one after the other, and where each word's end."""
        texts = [chunk.text_of(w) for w in words.tolist()]
        text = b"\n".join(texts).decode() + "\n"
        if PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            ids = np.array(self.merges.encode_ordinary(PIECES.sub(r"\g<0> ", text.lower())), dtype=np.uint32)
            ends = np.flatnonzero(ids == self.line_end)
            return np.delete(ids, ends), ends - np.arange(ends.size)
        found = self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)
        lists = [f.ids for f in found]
        return np.array([i for own in lists for i in own], dtype=np.uint32), np.cumsum([len(own) for own in lists])


def encoder(description: str) -> WordEncoder:
    """The process's encoder for a description, made once so that its table lasts over tasks."""
    if description not in _encoders:
        _encoders[description] = WordEncoder(description)
    return _encoders[description]


def tokenizer_description(tokenizer_dir: str | None, name: str) -> str:
    """The text of a tokenizer file on the driver; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()
