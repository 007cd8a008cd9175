"""Fast exact encoding with a ``tokenizers`` file inside Spark tasks.

Tokenizers whose first step splits at white space encode every run of
"white space plus following word" on its own. Such runs repeat constantly, so
each worker process keeps the ids of those it has seen and only encodes new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

_UNITS = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+").findall
_PLAIN_SPACE = frozenset(" \n\t\r")
#: White space, Latin letters, and ASCII punctuation but for the apostrophe, which can bind letters.
_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: About 200 bytes each.
_MAX_KNOWN = 1_000_000


def _byte_symbols() -> dict[int, str]:
    """The symbols by which byte-level models write the UTF-8 bytes of Latin letters and the space.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    others = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    symbol = {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}
    return {c: "".join(symbol[b] for b in chr(c).encode()) for c in [32, *range(192, 256)]}


class _Apart(Exception):
    """A unit that cannot be encoded without what follows it."""


class _Known(dict):
    """Packed ids by unit; a new unit is encoded when first looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        if len(self) > _MAX_KNOWN:
            self.clear()
        ids = self[unit] = self.encode(unit)
        return ids


class TextEncoder:
    """Encodes texts to packed little-endian ids, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        self.by_unit = _splits_at_white_space(spec)
        self.lower = "Lowercase" in str(spec["normalizer"])
        self.keeps_space = spec["pre_tokenizer"] and spec["pre_tokenizer"]["type"] == "ByteLevel"
        self.symbols = _byte_symbols()
        self.known = _Known(self._unit)

    def _whole(self, text: str) -> bytes:
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _unit(self, unit: str) -> bytes:
        word = _WORD(unit)
        if word:
            space, letters, marks = word.groups()
            if marks:
                return self.known[space + letters] + self.known[marks]
            if space == "\n":
                return self.known[space] + self.known[letters]
            # The model alone, without the steps that split and clean whole texts.
            letters = letters.lower() if self.lower else letters
            tokens = self.tokenizer.model.tokenize((space * self.keeps_space + letters).translate(self.symbols))
            return array(self.dtype.char, [t.id for t in tokens]).tobytes()
        # Other white space at a unit's end would join the run that follows it.
        if unit[-1].isspace() and not _PLAIN_SPACE.issuperset(unit):
            raise _Apart
        return self._whole(unit)

    def encode(self, text: str) -> bytes:
        if self.by_unit:
            try:
                return b"".join(map(self.known.__getitem__, _UNITS(text)))
            except _Apart:
                pass
        return self._whole(text)


def _splits_at_white_space(spec: dict) -> bool:
    """Whether text around a change from a word to white space is always encoded apart."""
    added = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
        for t in spec.get("added_tokens", [])
    )
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    level = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
    own = len(steps) == 1 and steps[0].get("use_regex", False)
    split = (
        len(steps) == 2
        and steps[0].get("type") == "Split"
        and steps[0].get("behavior") == "Removed"
        and steps[0].get("invert", False)
        and " " not in str(steps[0]["pattern"].get("Regex", " "))
        and r"\s+" not in str(steps[0]["pattern"].get("Regex", ""))
    )
    names = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    simple = spec.get("normalizer") is None or set(names) <= {"NFC", "Replace", "Lowercase"} and bool(names)
    return added and level and (own or split) and simple


@cache
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for ``path``, with the units it knows."""
    return TextEncoder(path)
