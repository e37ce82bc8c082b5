"""Token ids of texts, by a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from firstseen.llm.words import WordMemory

# Words remembered per Python worker (about 200 bytes each); beyond it the
# memory starts afresh.
REMEMBERED_WORDS = 300_000
_WORD_AND_MARK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:*#$%&|!?]*)")
_PROBES = ("Ab cD", "one,\ntwo  three", "x.\t7up (that)", "Zürich ça va")
# Byte-level vocabularies spell bytes that don't print as letters from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class TextTokenizer:
    """Encodes whole texts to little-endian 32-bit ids.

    For a tokenizer that drops white space, a text's ids are those of its
    words one after another, so each word is encoded once per worker and then
    looked up. For one that drops case too, plain Latin words go straight to
    its vocabulary model. Both properties are tested on a few probes when the
    file is read; other tokenizers encode each text as a whole.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.by_word = all(
            self._whole(p) == b"".join(self._whole(w) for w in p.replace("\n", " ").split(" ")) for p in _PROBES
        )
        self.plain = self.by_word and all(self._whole(w) == self._model(w.lower()) for w in ("The", "oNION", "zebras", "ÀÖØßéÿ", "Ça"))
        self.words = _WordIds(self)

    def _whole(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_SPELLING)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def word(self, word: str) -> bytes:
        found = _WORD_AND_MARK.fullmatch(word) if self.plain else None
        if not found:
            return self._whole(word) if word else b""
        letters, marks = found.groups()
        if not marks:
            return self._model(letters.lower())
        return (self.words.get(letters) or self._model(letters.lower())) + self.words[marks]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class _WordIds(WordMemory):
    most_words = REMEMBERED_WORDS

    def __init__(self, tokenizer: TextTokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.word(word)
        if len(word) <= 64:
            self.remember(word, ids)
        return ids


_loaded: dict[str, TextTokenizer] = {}


def tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, read once per Python process."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]
