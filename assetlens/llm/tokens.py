"""Token ids of many texts with a cache of encoded pieces.

The vocabulary lower-cases, drops white space and splits texts into runs of
letters, single digits and runs of other signs before merging, so a text's ids
are the ids of those pieces one after the other. Pieces recur, so each distinct
one is encoded once per worker and looked up afterwards.

Texts of printable Latin-1 characters are split here by the vocabulary's own
pattern; in all others only spaces and line feeds are taken as borders, and the
tokenizer does the rest.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered per worker before the cache starts anew; bounds its memory.
CACHE_PIECES = 300_000

PLAIN_TEXT = re.compile(r"[\n\x20-\x7e\xa1-\xff]*")
PLAIN_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff]+|[0-9²³¹¼½¾]"
    r"|[^\sa-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff0-9²³¹¼½¾]+"
)


class PieceEncoder:
    """Encodes texts of a tokenizer that never joins characters across white space."""

    def __init__(self, path: str, cache_pieces: int = CACHE_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        spec["normalizer"] = None
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        spec["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}
        self._merges = Tokenizer.from_str(json.dumps(spec))
        # every piece ends with exactly one token that carries the word-end mark
        vocabulary = spec["model"]["vocab"]
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._limit = cache_pieces
        self._clear()

    def _clear(self) -> None:
        self._slot: dict[str, int] = {"": 0}
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        start = len(self._slot)
        self._slot.update(zip(pieces, range(start, start + len(pieces))))
        self._ids = np.concatenate((self._ids, ids))
        self._lengths = np.concatenate((self._lengths, lengths))

    def _learn_plain(self, pieces: set[str]) -> None:
        """Encode many pieces at a time, cut again at the word-end marks."""
        new = list(pieces.difference(self._slot))
        lines = [" ".join(new[i : i + 200]) for i in range(0, len(new), 200)]
        encoded = [e.ids for e in self._merges.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.array(list(itertools.chain.from_iterable(encoded)), np.uint32)
        ends = np.flatnonzero(self._ends_piece[ids]) + 1
        self._remember(new, ids, np.diff(ends, prepend=0))

    def _learn_other(self, words: set[str]) -> None:
        new = list(words.difference(self._slot))
        encoded = [e.ids for e in self._whole.encode_batch_fast(new, add_special_tokens=False)]
        ids = np.array(list(itertools.chain.from_iterable(encoded)), np.uint32)
        self._remember(new, ids, np.fromiter(map(len, encoded), np.int64, len(encoded)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        if len(self._slot) > self._limit:
            self._clear()
        plain, other, split = set(), set(), []
        for text in texts:
            # "<|" may begin a special token, which only the whole tokenizer knows
            if PLAIN_TEXT.fullmatch(text) and "<|" not in text:
                split.append(PLAIN_PIECES.findall(text.lower()))
                plain.update(split[-1])
            else:
                split.append(text.replace("\n", " ").split(" "))
                other.update(split[-1])
        self._learn_plain(plain)
        self._learn_other(other)
        n_pieces = np.fromiter(map(len, split), np.int64, len(split))
        pieces = itertools.chain.from_iterable(split)
        slots = np.fromiter(map(self._slot.__getitem__, pieces), np.int64, int(n_pieces.sum()))
        starts = np.cumsum(self._lengths) - self._lengths
        taken = self._lengths[slots]
        ends = np.concatenate(([0], np.cumsum(taken)))
        gather = np.arange(ends[-1]) + np.repeat(starts[slots] - ends[:-1], taken)
        per_text = np.diff(ends[np.concatenate(([0], np.cumsum(n_pieces)))])
        return self._ids[gather], per_text


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, kept for the life of the worker."""
    return PieceEncoder(path)
