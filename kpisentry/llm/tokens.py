"""Encode many texts with a saved tokenizer, each distinct piece of text once.

The two kinds of tokenizer handled here split a text by a pattern before they
encode, so a text may be cut where that pattern always cuts. The distinct
pieces between those places are few compared with the text, and go through the
``tokenizers`` library once per worker process. Added tokens, such as
``<|endoftext|>``, are taken out of a text first, as the library does, and what
stands between them is encoded like texts of its own. Texts of any other
tokenizer are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kpisentry.llm.words import Words, text_buffer

_MOST_PIECES = 400_000


def _table(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


_ALNUM = _table(bytes(c for c in range(128) if chr(c).isalnum()))
_SPACE = _table(b" \t\n\v\f\r")
_PRINTED = _table(bytes(range(33, 127)))
# An apostrophe may begin a contraction together with the letters after it.
_PUNCTUATION = _PRINTED & ~_ALNUM & ~_table(b"'")
# ASCII letters in lower case, white space as plain spaces.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[_SPACE] = ord(" ")


def pick(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the tokenizer's pattern surely cuts: before the last white space in front of a
    word, and between a letter or digit and punctuation. Only ASCII and Latin-1 letters
    are told apart; near any other character nothing is cut."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n:
        latin = np.zeros(n, bool)
        latin[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        begins = _ALNUM[data] | latin
        ends = _ALNUM[data]
        ends[1:] |= latin[:-1]
        punctuation = _PUNCTUATION[data]
        cut[: n - 1] = _SPACE[data[:-1]] & (begins[1:] | _PRINTED[data[1:]])
        cut[bounds[1:] - 1] = False  # what follows is another text
        cut[1:n] |= (ends[:-1] & punctuation[1:]) | (punctuation[:-1] & begins[1:])
        cut[bounds] = True
    return np.flatnonzero(cut[:n])


class Encoder:
    """Token ids of texts; keeps the ids of pieces already seen, each under a 64-bit hash of its text.

    After ``_MOST_PIECES`` new pieces, those not met again since the last clearance go.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            saved = json.load(f)
        splitter, normalizer = saved.get("pre_tokenizer") or {}, saved.get("normalizer")
        self.folds = False
        if splitter.get("type") == "ByteLevel":
            self.cuts = splitter["use_regex"] and not splitter["add_prefix_space"] and normalizer is None
        else:
            pattern = str((splitter.get("pretokenizers") or [{}])[0].get("pattern"))
            self.cuts = self.folds = r"[^\s\p{L}\p{N}]+" in pattern.replace("\\\\", "\\") and "Lowercase" in str(normalizer)
        added = saved.get("added_tokens") or []
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")) or not all(t["special"] for t in added):
            self.cuts = self.folds = False  # where such a token stands depends on the text around it
        self.added = {t["content"].encode(): t["id"] for t in added} if self.cuts else {}
        self.find_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))).finditer
        # Added tokens are found before a text is cut; a piece that only looks like one after folding is ordinary text.
        self.tokenizer.encode_special_tokens = self.cuts
        # Hashes of the known pieces in order; their ids are ``flat[start : start + size]``.
        self.known, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes, self.met, self.kept = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool), 0

    def _clear(self) -> None:
        """Drop the pieces that no text has met since the last clearance."""
        self.flat = pick(self.flat, self.starts[self.met], self.sizes[self.met])
        self.known, self.sizes = self.known[self.met], self.sizes[self.met]
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.met, self.kept = np.zeros(len(self.known), bool), len(self.known)

    def _added_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Start, end and id of each added token in the texts, one per row."""
        raw = data.tobytes() if self.added else b""
        found = []
        if any(token in raw for token in self.added):
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                found += [(*m.span(), self.added[m[0]]) for m in self.find_added(raw, lo, hi)]
        return np.array(found, np.int64).reshape(-1, 3)

    def _learn(self, pieces: pa.Array, hashes: np.ndarray) -> None:
        """Add pieces that are not known yet, given in order of their hashes."""
        sizes, flat = [], [self.flat]
        for lo in range(0, len(pieces), 20_000):
            some = pieces.slice(lo, 20_000).to_pylist()
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int32, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        sizes = np.concatenate(sizes)
        starts = len(self.flat) + np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.searchsorted(self.known, hashes)
        self.flat = np.concatenate(flat)
        self.known, self.met = np.insert(self.known, at, hashes), np.insert(self.met, at, False)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece stands among the known ones, and whether it is one."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return at, self.known[at] == hashes

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the bounds of each text's ids."""
        added = self._added_tokens(data, bounds)
        if self.cuts:
            starts = piece_starts(data, np.sort(np.concatenate([bounds, added[:, 0], added[:, 1]])))
            begun, over = np.searchsorted(added[:, 0], starts, "left"), np.searchsorted(added[:, 1], starts, "right")
            starts = starts[begun == over]  # nothing is cut inside an added token
        else:
            starts = np.unique(bounds[:-1][np.diff(bounds) > 0])
        edges = np.append(starts, len(data)).astype(np.int64)
        buffer = pa.py_buffer(_FOLDED[data] if self.folds else data)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), buffer).dictionary_encode()
        spelt, edges = text_buffer(pieces.dictionary)
        hashes = Words(spelt, edges[:-1], edges[1:], edges[:1]).hashes()
        order = np.argsort(hashes)  # searching in order is several times faster
        hashes = hashes[order]
        if len(self.known) - self.kept > _MOST_PIECES:
            self._clear()
        slots, found = self._find(hashes)
        if not found.all():
            new = np.flatnonzero(~found)
            self._learn(pieces.dictionary.take(pa.array(order[new])), hashes[new])
            slots, _ = self._find(hashes)
        self.met[slots] = True
        slots = slots[np.argsort(order)][pieces.indices.to_numpy()]
        sizes = self.sizes[slots].astype(np.int64)
        if len(added):
            at = np.searchsorted(starts, added[:, 0])
            sizes[at] = 1
        ids = pick(self.flat, self.starts[slots], sizes)
        if len(added):
            ids[(np.cumsum(sizes) - sizes)[at]] = added[:, 2]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(bounds))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This process's encoder for a saved tokenizer, kept from task to task.

    Spark runs one task per core, so the library's own threads would only take time from other tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
