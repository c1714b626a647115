"""Fast encoding of many texts with a tokenizer that drops blanks."""

from __future__ import annotations

from array import array
from itertools import islice
from string import ascii_letters, punctuation

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 600_000  # words, of about 200 bytes each
MARKS = punctuation.encode()
WORDS_PER_TEXT = 200  # the tokenizer takes longer for the words of a long text


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, each followed by id 0.

    When the tokenizer treats blank-separated words on their own, words are encoded once
    and remembered, within a fixed number; otherwise whole texts are encoded.  When it also
    ignores case, words that differ only in the case of A-Z are one word.  When it also cuts
    off closing marks and ends words with tokens of their own, words of plain letters are
    encoded once for all the marks that follow them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        marks = [(k, t.content) for k, t in added.items() if t.special and not t.normalized and not t.single_word]
        self.separator_id, self.separator = min(marks, default=(0, ""))
        probe = "Ab, c'd\n\t e1 "
        self.by_word = bool(marks) and self._ids(probe) == b"".join(map(self._ids, probe.split()))
        letters = " ".join(ascii_letters)
        self.ignores_case = self._ids(letters) == self._ids(letters.lower())
        self.closing = self._closing_tokens() if self.by_word else None
        self.exact = [t.content.encode().lower() for t in added.values()]  # added tokens may heed case

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _closing_tokens(self) -> np.ndarray | None:
        """By id, whether a token ends a word; None if words can't be told apart by that."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or any(self._ids(f"ab{mark}") != self._ids("ab") + self._ids(mark) for mark in [*punctuation, punctuation]):
            return None
        vocabulary = self.tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return closing

    def _learn(self, words: set[bytes]) -> None:
        if self.closing is None:
            return self._learn_apart(list(words))
        ends = {w: len(w.rstrip(MARKS)) for w in words}
        ends = {w: end for w, end in ends.items() if w[:end].isalpha()}  # of bytes, so only A-Z and a-z count
        marks = {w[end:] for w, end in ends.items() if end < len(w)}
        self._learn_letters(list({w[:end] for w, end in ends.items()}.difference(self.words)))
        self._learn_apart(list((words - ends.keys() | marks).difference(self.words)))
        self.words.update((w, self.words[w[:end]] + self.words[w[end:]]) for w, end in ends.items() if end < len(w))

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode new words of letters only, each of which ends with the one closing token it has."""
        parts = (words[at : at + WORDS_PER_TEXT] for at in range(0, len(words), WORDS_PER_TEXT))
        data = b"".join(self._ids(b" ".join(part).decode()) for part in parts)  # one by one: a batch would start threads in every task
        ends = ((np.flatnonzero(self.closing[np.frombuffer(data, np.uint32)]) + 1) * 4).tolist()
        if len(ends) != len(words):
            return self._learn_apart(words)
        self.words.update((w, data[start:end]) for w, start, end in zip(words, [0, *ends], ends))

    def _learn_apart(self, words: list[bytes]) -> None:
        """Encode new words in one call, with a special token between them that shows where each ends."""
        mark = self.separator.encode()
        alone = [w for w in words if mark in w]
        self.words.update((w, self._ids(w.decode())) for w in alone)
        plain = [w for w in words if mark not in w] if alone else words
        ids = self._ids(mark.join(plain).decode())
        found = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.separator_id) * 4
        starts, ends = [0, *(found + 4).tolist()], [*found.tolist(), len(ids)]
        self.words.update((w, ids[start:end]) for w, start, end in zip(plain, starts, ends))

    def _split(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        low = data.lower() if self.ignores_case else data
        return (data if any(token in low for token in self.exact) else low).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if not self.by_word:
            return [self._ids(text or "") + bytes(4) for text in texts]
        split = [self._split(text) for text in texts]
        if len(self.words) > REMEMBERED:  # common words came first
            self.words = dict(islice(self.words.items(), REMEMBERED // 2))
        known = self.words
        missing = set().union(*split).difference(known)
        if missing:
            self._learn(missing)
        return [b"".join(map(known.__getitem__, words)) + bytes(4) for words in split]
