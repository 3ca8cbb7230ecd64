"""Token ids of texts, each distinct word encoded once.

For tokenizers that drop white space and never join characters across it, the
ids of a text are the ids of its words one after the other. Corpora repeat
their words, so the encoder keeps the ids of words it has seen, until no text
has come for some seconds: Spark reuses Python processes for other work. If the
tokenizer also ignores case and parts letters from punctuation, a word such as
``Bridge,`` is looked up as ``bridge`` and ``,``.
"""

from __future__ import annotations

import os
from functools import lru_cache
from threading import Lock, Timer

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 10_000
IDLE_SECONDS = 3


class WordEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark_id, self.mark = special[0] if special else (None, None)
        self.known: dict[bytes, bytes] = {}
        self.lock, self.idle = Lock(), None
        self.parts = self._encode_apart("Ab.,") == self._encode_apart("ab") + self._encode_apart(".,")

    def _encode_apart(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Learn new words, by their parts where that gives the same ids."""
        split = {}
        for word in words if self.parts else ():
            stem = word.lower().rstrip(b".,")
            if stem != word and stem[-1:].isalnum() and b"<" not in word:
                split[word] = stem, word[len(stem):]
        self._encode_together(list(words.difference(split).union(*split.values()).difference(self.known, (b"",))))
        self.known[b""] = b""
        self.known.update((word, self.known[stem] + self.known[rest]) for word, (stem, rest) in split.items())

    def _encode_together(self, words: list[bytes]) -> None:
        """Encode many words in one text, with a special token between them."""
        texts = [w.decode() for w in words]
        plain = [k for k, t in enumerate(texts) if self.mark and "<" not in t]
        for k in set(range(len(texts))).difference(plain):
            self.known[words[k]] = self._encode_apart(texts[k])
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            joined = self.mark.join(texts[k] for k in part)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            for k, piece in zip(part, np.split(ids, np.flatnonzero(ids == self.mark_id))):
                self.known[words[k]] = (piece[1:] if k != part[0] else piece).tobytes()

    def forget(self) -> None:
        """Free the memory of all words seen."""
        with self.lock:
            self.known.clear()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none)."""
        if self.idle:
            self.idle.cancel()
        if len(self.known) > CACHED_WORDS:
            self.forget()
        with self.lock:
            split = [(text or "").encode().split() for text in texts]
            missing = set().union(*split).difference(self.known)
            if missing:
                self._learn(missing)
            ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        self.idle = Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
