"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizer must treat white space only as a separator (its ids of a text are
then those of its words in a row). Each distinct word is encoded once and kept,
which makes long corpora many times cheaper than encoding text by text.
"""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from segmentry.llm.text import split_words

END_ID = 1
KEPT_WORDS = 200_000
_encoders: dict[str, "WordEncoder"] = {}


def encoder(path: str) -> "WordEncoder":
    """The encoder of a tokenizer file, one for each Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kept: dict[str, bytes] = {}
        self.marks = {m: self._ids([m])[0] for m in ".,"}
        # merge rules see bytes as letters: printable Latin-1 as it is, the others from 256 on
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = dict(zip((b for b in range(256) if b not in shown), range(256, 512)))

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, owner = np.array(found.ids, "<u4"), np.array(found.word_ids, np.int64)
        bounds = np.searchsorted(owner, np.arange(len(words) + 1))
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, most of them from those of the letters before a mark."""
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        kept, tokenize, out, rest = self.kept, self.tokenizer.model.tokenize, [], []
        for word in words:
            mark = self.marks.get(word[-1], b"")
            core = word[:-1] if mark else word
            low = core.lower()
            ids = kept.get(low)
            if ids is None:
                # letters alone are one piece for the merge rules, and a mark after them another
                if low.isalpha() and is_normalized("NFC", core) and "Σ" not in core:
                    raw = low if low.isascii() else low.encode().decode("latin-1").translate(self.letters)
                    ids = kept[low] = array("I", [t.id for t in tokenize(raw)]).tobytes()
                else:
                    rest.append(len(out))
                    out.append(b"")
                    continue
            out.append(ids + mark)
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            for i, ids in zip(part, self._ids([words[i] for i in part]), strict=True):
                out[i] = ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text ended by END_ID, and each text's start."""
        found = split_words(texts)
        coded = self.words(found.vocabulary.to_pylist()) + [np.array([END_ID], "<u4").tobytes()]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat, first = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(lengths) - lengths
        n = len(found.starts) - 1
        codes = np.full(len(found.codes) + n, len(coded) - 1, np.int64)
        codes[np.arange(len(found.codes)) + found.owners()] = found.codes
        taken = lengths[codes]
        ends = np.cumsum(taken)
        ids = flat[np.repeat(first[codes] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)]
        starts = np.concatenate(([0], ends))[found.starts + np.arange(n + 1)]
        return ids, starts
