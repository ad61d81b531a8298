"""Token ids of whole texts from a public tokenizer file, at the cost of its distinct words.

Byte-pair tokenizers never merge across the start of white space, nor from a
letter or digit into punctuation. So a text's ids are those of its words, each
with the white space before it, in a row, and a word's are those of its stem and
of the punctuation after it.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np

# Unicode's white space.
_WHITE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_UNIT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Words remembered by a worker before it starts afresh.
REMEMBERED = 600_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's contents, to travel with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def units(text: str) -> list[str]:
    """The words of a text, each with the white space before it."""
    words, gaps = text.split(), text.count(" ") + text.count("\n")
    if len(words) == gaps + 1 and len("".join(words)) + gaps == len(text) and "\0" not in text:
        # One blank or line feed between any two words: cutting before each is much faster than a pattern.
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return _UNIT.findall(text)


class Encoder:
    """Encodes texts with the ``tokenizers`` library, without special tokens."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [t.content for t in added]
        self._any_case = any(t.normalized for t in added)  # those are looked for after the text is normalized
        self._known: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of every unit in ``new``."""
        known, cut = self._known, {}
        for unit in new:
            stem = unit.rstrip(string.punctuation)
            if len(stem) < len(unit) and stem[-1:].isalnum():
                cut[unit] = stem, unit[len(stem):]
        parts = {part for pair in cut.values() for part in pair}
        asked = [u for u in parts.union(u for u in new if u not in cut) if u not in known]
        for unit, found in zip(asked, self._tokenizer.encode_batch_fast(asked, add_special_tokens=False)):
            known[unit] = array("I", found.ids).tobytes()
        for unit, (stem, tail) in cut.items():
            known[unit] = known[stem] + known[tail]

    def _holds_added(self, text: str) -> bool:
        """Whether the text may hold the string of an added token, such as the end of a text."""
        lower = text.lower() if self._any_case else ""
        return any(t in text or t.lower() in lower for t in self._added)

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """Ids of the whole text (NULL: empty), then ``end``."""
        text = text or ""
        if self._holds_added(text):  # one id stands for such a token, wherever it is: no word of its own
            return np.array([*self._tokenizer.encode(text, add_special_tokens=False).ids, end], np.uint32)
        own = units(text)
        new = {u for u in own if u not in self._known}
        if new:
            if len(self._known) + len(new) > REMEMBERED:
                self._known.clear()
                new = set(own)
            self._learn(new)
        return np.frombuffer(b"".join(map(self._known.__getitem__, own)) + np.uint32(end).tobytes(), np.uint32)


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The worker's encoder; what one task has learned serves the next."""
    return Encoder(spec)
