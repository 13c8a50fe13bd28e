"""Encoding whole texts word by word: the tokenizer sees each distinct word once.

This holds for tokenizers whose tokens never reach across the places where the
text is cut, which the callers' tests check against whole-text encoding.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm.batches import joined
from shelfwise.llm.hashing import WHITE, range_hashes, separators, words

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1 << 20

#: Words encoded in one call; the library's result for a word is far larger than its ids.
_AT_ONCE = 4096

#: Words to the number of ids of each, and all ids in a row.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def in_a_row(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each list, and the elements of all."""
    return np.fromiter(map(len, found), np.int32, len(found)), np.fromiter(chain.from_iterable(found), np.int32)


class WordMemory:
    """Token ids of words by hash, filled by ``encode`` as new words come up."""

    def __init__(self, encode: Encoder):
        self.encoder = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._starts, self._counts, self._ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self, blob: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Add words; ``hashes`` rise and are new."""
        counts, new = [], []
        for low in range(0, len(starts), _AT_ONCE):
            ranges = zip(starts[low:low + _AT_ONCE].tolist(), ends[low:low + _AT_ONCE].tolist())
            found = self.encoder([blob[a:b].decode() for a, b in ranges])
            counts.append(found[0])
            new.append(found[1])
        counts, new = np.concatenate(counts), np.concatenate(new)
        first = (len(self._ids) + np.cumsum(counts) - counts).astype(np.int32)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._places = np.insert(self._places, at, len(self._starts) + np.arange(len(counts), dtype=np.int32))
        self._starts, self._counts = np.concatenate([self._starts, first]), np.concatenate([self._counts, counts])
        self._ids = np.concatenate([self._ids, new])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return place, self._hashes[place] == hashes

    def encode(self, blob: bytes, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = self._find(distinct)[1]
        if not known.all():
            if len(self._hashes) + int((~known).sum()) > REMEMBERED:
                self._forget()
                known[:] = False
            self._learn(blob, starts[first[~known]], ends[first[~known]], distinct[~known])
        word = self._places[self._find(distinct)[0]][which] if len(hashes) else np.zeros(0, np.int32)
        counts = self._counts[word]
        before = np.cumsum(counts, dtype=np.int64) - counts
        return self._ids[np.arange(int(counts.sum())) + np.repeat(self._starts[word] - before, counts)], counts


_memories: dict[tuple, WordMemory] = {}


def shared_memory(key: tuple, make: Callable[[], Encoder]) -> WordMemory:
    """The worker process's memory for one tokenizer, kept from task to task."""
    if key not in _memories:
        _memories.clear()
        _memories[key] = WordMemory(make())
    return _memories[key]


@lru_cache(1)
def _joints(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Tables of letters and of the marks that no token joins to a letter before them."""
    special = "".join(token["content"] for token in json.loads(definition)["added_tokens"])
    marks = set(string.punctuation) - set(special)
    return separators(string.ascii_letters.encode()), separators("".join(sorted(marks)).encode())


def encode_by_words(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has (null: none).

    ``definition`` is the JSON of a tokenizer that drops white space, and
    whose tokens do not join a letter and a punctuation mark after it.
    """
    def make():
        tokenizer = Tokenizer.from_str(definition)
        return lambda words_: in_a_row([x.ids for x in tokenizer.encode_batch_fast(words_, add_special_tokens=False)])

    memory = shared_memory(("words", definition), make)
    blob, stops = joined(texts)
    starts, ends, hashes = words(np.frombuffer(blob, np.uint8), WHITE, _joints(definition))
    ids, counts = memory.encode(blob, starts, ends, hashes)
    reached = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, stops)]
    return ids, np.diff(np.concatenate([[0], reached]))


#: New words of one string that a byte-level tokenizer encodes.
_JOINED = 256


class _ByteLevel:
    """A byte-level BPE tokenizer that splits texts into words with one leading blank.

    Such a tokenizer keeps white space: the last blank of a run goes with the
    word after it, the others stand alone.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        # a vocabulary entry has one character per byte
        entries = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._sizes = np.zeros(max(entries.values()) + 1, np.int64)
        self._sizes[list(entries.values())] = [len(entry) for entry in entries]
        self._plain = ~WHITE & (np.arange(256) < 128)
        #: what shows, after a blank, that a word begins there: no white space, and no special token
        self._begins = self._plain & ~separators(b"".join(
            token["content"].encode()[:1] for token in parts["added_tokens"]))

    def units(self, blob: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges that are encoded alike alone and in their text.

        ``stops`` has the offset after each text and the byte that follows it.
        A text is cut before a run of white space that follows an ASCII
        character, and before the last blank of a run where a word begins.
        """
        cut = WHITE[blob]
        cut[1:-1] &= self._plain[blob[:-2]] | self._begins[blob[2:]]
        cut[stops - 1] = False
        cut[np.concatenate([[0], stops[:-1]])] = True
        starts = np.flatnonzero(cut)
        ends = np.minimum(np.append(starts[1:], len(blob)), stops[np.searchsorted(stops, starts, side="right")] - 1)
        filled = starts < ends
        return starts[filled], ends[filled]

    def encode(self, words_: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with a blank are encoded many at a time, and told apart by the tokens' lengths."""
        data = [word.encode() for word in words_]
        alone = np.array([not (len(x) > 1 and x[0] == 32 and self._begins[x[1]]) for x in data])
        order = np.argsort(~alone, kind="stable")
        single = int(alone.sum())
        texts = [words_[i] for i in order[:single]]
        texts += ["".join([words_[i] for i in order[low:low + _JOINED]])
                  for low in range(single, len(order), _JOINED)]
        _, ids = in_a_row([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        reached = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(data[i]) for i in order])) + 1
        counts = np.diff(reached, prepend=0)
        # back to the order given
        place = np.argsort(order)
        given = counts[place]
        before = np.cumsum(given) - given
        return given.astype(np.int32), ids[np.arange(len(ids)) + np.repeat((reached - counts)[place] - before, given)]


@lru_cache(1)
def _byte_level(definition: str) -> _ByteLevel:
    return _ByteLevel(definition)


def encode_byte_level(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has (null: none).

    ``definition`` is the JSON of a byte-level BPE tokenizer with the usual
    split into words with one leading blank.
    """
    tokenizer = _byte_level(definition)
    memory = shared_memory(("bytes", definition), lambda: tokenizer.encode)
    blob, stops = joined(texts)
    if not len(stops):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    data = np.frombuffer(blob, np.uint8)
    starts, ends = tokenizer.units(data, stops)
    ids, counts = memory.encode(blob, starts, ends, range_hashes(data, starts, ends))
    reached = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, stops)]
    return ids, np.diff(np.concatenate([[0], reached]))
