"""Token counts from a tokenizer compiled into a finite-state transducer.

The transducer reads characters and knows after each one how many tokens the
text so far has; a transition carries the change of that count. Its states are
compiled when first reached: a state holds, for every place where a piece that
is not finished yet may have begun, what has been read of it, which token ends
before it, and how many tokens have been counted since.

Texts are cut into chunks that run side by side. A chunk maps the state it is
entered in to the state it is left in and a count. Between two characters that
no piece joins, every state leads to the same one, so the map of a chunk is a
short head that depends on the entry state and a constant rest. The rests run
first; a scan over the chunks then composes the maps, passing each exit state on
as the next entry state.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortlens.llm.pieces import SPACE, load, read_model
from cohortlens.llm.texts import text_column, with_struct

CHUNK = 512
# Compiled states kept per Python process; reaching it drops all but those in use.
MAX_STATES = 250_000
START = (("", "", 0),)


class Transducer:
    """Character classes, states and their transitions of one BPE model."""

    def __init__(self, model: bytes, max_states: int = MAX_STATES):
        self.pieces = load(model)
        self.max_states = max_states
        ids = self.pieces.ids
        joined = sorted({char for pair in self.pieces.joined for char in pair})
        # Classes: each character that pieces join, then characters that always
        # stand alone, by the number of tokens they take (bytes without a piece).
        self.chars = joined
        self.width = len(joined) + 5
        self.class_of = np.empty(0x110000, np.int32)
        for tokens, first, stop in ((1, 0, 0x80), (2, 0x80, 0x800), (3, 0x800, 0x10000), (4, 0x10000, 0x110000)):
            self.class_of[first:stop] = len(joined) + tokens
        for piece in ids:
            if len(piece) == 1:
                self.class_of[ord(piece)] = len(joined) + 1
        self.class_of[[ord(char) for char in joined]] = np.arange(len(joined))
        self.class_of[ord(" ")] = self.class_of[ord(SPACE)]
        self.joins = np.zeros((self.width, self.width), bool)
        for a, b in self.pieces.joined:
            self.joins[self.class_of[ord(a)], self.class_of[ord(b)]] = True
        self.openings = {piece[:n] for piece in ids for n in range(1, len(piece))}
        self.clear()

    def clear(self) -> None:
        self.keys, self.numbers = [START], {START: 0}
        # Transitions by state * width + symbol, in a hash table that stays mostly empty.
        self.filled = 0
        self.pairs = np.full(1 << 16, -1, np.int64)
        self.next = np.full(1 << 16, -1, np.int32)
        self.emit = np.zeros(1 << 16, np.int8)

    def number(self, key: tuple) -> int:
        if key not in self.numbers:
            self.numbers[key] = len(self.keys)
            self.keys.append(key)
        return self.numbers[key]

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """Where the transitions ``pairs`` stand, or the free slots for them."""
        mask = len(self.pairs) - 1
        slot = (pairs * 0x9E3779B1 >> 12) & mask
        found = self.pairs[slot]
        taken = np.flatnonzero((found != pairs) & (found >= 0))
        while len(taken):
            slot[taken] = (slot[taken] + 1) & mask
            found = self.pairs[slot[taken]]
            taken = taken[(found != pairs[taken]) & (found >= 0)]
        return slot

    def put(self, pair: int, to: int, tokens: int) -> None:
        if self.filled * 4 > len(self.pairs):
            held = np.flatnonzero(self.pairs >= 0)
            old = self.pairs[held], self.next[held], self.emit[held]
            size = len(self.pairs) * 4
            self.pairs, self.next, self.emit = np.full(size, -1, np.int64), np.full(size, -1, np.int32), np.zeros(size, np.int8)
            self.filled = 0
            for item in zip(*(column.tolist() for column in old)):
                self.put(*item)
        mask = len(self.pairs) - 1
        slot = (pair * 0x9E3779B1 >> 12) & mask
        while self.pairs[slot] >= 0:
            slot = (slot + 1) & mask
        self.pairs[slot], self.next[slot], self.emit[slot] = pair, to, tokens
        self.filled += 1

    def compile(self, state: int, symbol: int) -> None:
        """Fill in one transition."""
        if symbol >= len(self.chars):
            target, tokens = START, max(1, symbol - len(self.chars))
        else:
            char, open_, ending, tokens = self.chars[symbol], [], None, None
            for begun, before, since in self.keys[state]:
                if not begun and before and (before[-1], char) not in self.pieces.joined:
                    before = ""
                piece = begun + char
                if ending is None and (piece in self.pieces.ids or not begun) and self.pieces.fits(before, piece):
                    ending, tokens = piece, 1 - since
                if piece in self.openings:
                    open_.append((piece, before, since))
            target = (*((piece, before, since + tokens) for piece, before, since in open_), ("", ending, 0))
        self.put(state * self.width + symbol, self.number(target), tokens)

    def compact(self, states: np.ndarray) -> np.ndarray:
        """Forget all states but ``states``, which get new numbers."""
        used, where = np.unique(states, return_inverse=True)
        keys = [self.keys[i] for i in used]
        self.clear()
        return np.array([self.number(key) for key in keys], np.int64)[where]

    def run(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray, keys: list) -> tuple[list, np.ndarray]:
        """Read ``symbols[begin:end]`` of every chunk from its entry state; exit states and counts."""
        order = np.argsort(begin - end, kind="stable")
        at, length = begin[order], (end - begin)[order]
        state = np.array([self.number(keys[i]) for i in order], np.int64)
        count = np.zeros(len(order), np.int64)
        for step in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -step, side="left"))
            if len(self.keys) > self.max_states:
                state = self.compact(state)
            pairs = state[:live] * self.width + symbols[at[:live] + step]
            slot = self.slots(pairs)
            if (missing := self.next[slot] < 0).any():
                for pair in np.unique(pairs[missing]).tolist():
                    self.compile(*divmod(pair, self.width))
                slot = self.slots(pairs)
            count[:live] += self.emit[slot]
            state[:live] = self.next[slot]
        exits, counts = [None] * len(order), np.empty_like(count)
        counts[order] = count
        for place, number in zip(order.tolist(), state.tolist()):
            exits[place] = self.keys[number]
        return exits, counts

    def count(self, texts: list[str], chunk: int = CHUNK) -> np.ndarray:
        """Tokens of every text."""
        # Texts begin with the mark of a word start; an empty text has no tokens.
        marked = [SPACE + text if text else "" for text in texts]
        sizes = np.array([len(text) for text in marked], np.int64)
        symbols = self.class_of[np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)]
        stops = np.cumsum(sizes)
        parts = -(-sizes // chunk)
        text_of = np.repeat(np.arange(len(texts)), parts)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = (stops - sizes)[text_of] + nth * chunk
        end = np.minimum(begin + chunk, stops[text_of])
        # Where no piece joins a character to the one before, and at the start of a text, all states agree.
        free = np.ones(len(symbols) + 1, bool)
        free[1:-1] = ~self.joins[symbols[:-1], symbols[1:]]
        free[(stops - sizes)[sizes > 0]] = True
        places = np.flatnonzero(free)
        first = np.minimum(places[np.searchsorted(places, begin)], end) if len(begin) else begin
        exits, counts = self.run(symbols, first, end, [START] * len(begin))
        # The scan: a head can run once the chunk before it has an exit state.
        waiting = np.flatnonzero(first > begin)
        settled = first < end
        while len(waiting):
            ready = waiting[settled[waiting - 1]]
            left, more = self.run(symbols, begin[ready], first[ready], [exits[i - 1] for i in ready])
            counts[ready] += more
            for i, key in zip(ready.tolist(), left):
                if not settled[i]:
                    exits[i] = key
            settled[ready] = True
            waiting = np.setdiff1d(waiting, ready, assume_unique=True)
        return np.bincount(text_of, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    return Transducer(model)


def count_tokens(docs: DataFrame, model: bytes | None = None, limit: int = 4096,
                 keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id) with n_bytes, n_tokens and over_limit per document.

    A null text counts as empty: no bytes and no tokens. Repeated rows stay
    repeated.
    """
    model = model or read_model()

    def make():
        def work(texts: list[str]) -> pd.DataFrame:
            tokens = transducer(model).count(texts)
            return pd.DataFrame({"n_bytes": [len(text.encode()) for text in texts],
                                 "n_tokens": tokens, "over_limit": tokens > limit})
        return work

    return with_struct(docs, text_column(make, "n_bytes long, n_tokens long, over_limit boolean")("text"),
                       keep or ["doc_id"])
