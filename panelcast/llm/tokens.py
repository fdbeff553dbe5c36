"""Token ids of whole texts, computed once per distinct word.

Byte-pair tokenizers never merge across the start of a word, so a text's ids
are the ids of its words in order.  Each task remembers the words it has met,
which is many times faster than encoding running text.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

REMEMBERED_WORDS = 500_000

# Latin-1 letters stay single letters under every normalizer of the supported files.
_LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
_PLAIN = re.compile(rf"( ?)([{_LETTERS}]+)([.,]?)").fullmatch


class _Slots(dict):
    """Gives each new word the next number and notes it for encoding."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        self.new.append(word)
        return slot


class WordEncoder:
    """Encodes lists of texts with a `tokenizers` file.

    The file must split text before a space that follows a word, and before a
    full stop or comma that follows a letter, as byte-level vocabularies do.
    Its added tokens must match as they stand; inside a text they get their own ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = {ord(c): self._pieces_of(c)[0] for c in _LETTERS}
        self._space = self._pieces_of(" a")[0][:-1]
        self._added = {token.content: i for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        # Where several match at one place, the longest counts.
        names = "|".join(re.escape(name) for name in sorted(self._added, key=len, reverse=True))
        self._cut = re.compile(f"({names})").split if names else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self._slots = _Slots()
        self._pieces: dict[str, list[int]] = {}
        self._ids = np.zeros(0, np.uint32)
        self._first = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._open = np.zeros(0, bool)

    def _learn(self) -> None:
        new, self._slots.new = self._slots.new, []
        if not new:
            return
        found = [self._word_ids(w) for w in new]
        length = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))
        self._first = np.concatenate((self._first, len(self._ids) + np.cumsum(length) - length))
        self._length = np.concatenate((self._length, length))
        self._ids = np.concatenate((self._ids, ids))
        # White space before a space may belong to one token with it.
        self._open = np.concatenate((self._open, [w[-1:].isspace() for w in new]))

    def _word_ids(self, word: str) -> list[int]:
        """Ids of one word: plain Latin words by their letters' known forms,
        all others through the library's normalizer and splitter."""
        if word in self._added:
            return [self._added[word]]
        if plain := _PLAIN(word):
            space, letters, mark = plain.groups()
            ids = self._piece_ids((self._space if space else "") + letters.translate(self._letters))
            return ids + self._piece_ids(mark) if mark else ids
        out: list[int] = []
        for piece in self._pieces_of(word):
            out += self._piece_ids(piece)
        return out

    def _pieces_of(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _piece_ids(self, piece: str) -> list[int]:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._pieces[piece] = [x.id for x in self._model.tokenize(piece)]
        return ids

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each text followed by `end_id`, and the number of ids per text."""
        if len(self._slots) > REMEMBERED_WORDS:
            self._forget()
        lookup = self._slots.__getitem__
        parts = [self._words(text) for text in texts]
        slots = [np.fromiter(map(lookup, p), np.int64, len(p)) for p in parts]
        self._learn()
        for i, p in enumerate(parts):
            if len(p) > 1 and self._open[slots[i][:-1]].any():
                slots[i] = np.fromiter(map(lookup, self._rejoined(p)), np.int64)
        self._learn()
        words = np.fromiter(map(len, slots), np.int64, len(slots))
        every = np.concatenate(slots) if slots else np.zeros(0, np.int64)
        length = self._length[every]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        flat = self._ids[np.repeat(self._first[every] - ends + length, length) + np.arange(total)]
        before = np.concatenate(([0], ends))[np.cumsum(words)] if len(words) else np.zeros(0, np.int64)
        return np.insert(flat, before, end_id), np.diff(before, prepend=0) + 1

    def _words(self, text: str) -> list[str]:
        """The text cut before each space and around added tokens."""
        out: list[str] = []
        for i, part in enumerate(self._cut(text)):
            out += [part] if i % 2 or "\0" in part else part.replace(" ", "\0 ").split("\0")
        return out

    def _rejoined(self, parts: list[str]) -> list[str]:
        out = [parts[0]]
        for p in parts[1:]:
            if out[-1][-1:].isspace() and p not in self._added:
                out[-1] += p
            else:
                out.append(p)
        return out
