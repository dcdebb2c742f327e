"""SentencePiece BPE encoding by a table of each prefix's last token.

For every prefix of a word there is exactly one token that can end its
encoding. An automaton over all pieces lists the pieces that end at a position;
the one that fits behind the last token of the prefix before it is stored.
Following the table back from the end of the word recovers the ids. The time is
linear in the text, without a queue of merges.

No piece crosses the start of a word or holds a character that stands alone, so
words encode on their own and repeated words are looked up.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from cohortlens.llm.pieces import SPACE, load, read_model
from cohortlens.llm.texts import text_column, with_struct

# Words remembered per Python process. When so many are new, those before them
# are forgotten unless they were asked for again, so frequent words stay.
REMEMBERED_WORDS = 400_000


class WordIds(dict):
    """Token ids by word, computed when first asked for.

    They are tuples, since Python's garbage collector passes over tuples of numbers.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        self.pieces = load(model)
        self.endings = ahocorasick.Automaton()
        for piece, number in self.pieces.ids.items():
            self.endings.add_word(piece, (number, len(piece)))
        self.endings.make_automaton()
        self.text_of = {number: piece for piece, number in self.pieces.ids.items()}
        self.fitting: dict[int, bool] = {}
        inner = "".join(re.escape(char) for char in sorted({a for pair in self.pieces.joined for a in pair} - {SPACE}))
        self.words = re.compile(f"{SPACE}*[{inner}]+|{SPACE}+|[^{inner}{SPACE}]")

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(word) > 64:
            return self.encode(word)
        ids = self.older.get(word)
        if ids is None:
            # A last character that no piece joins to the one before, such as a full stop, encodes on its own.
            apart = len(word) > 1 and (word[-2], word[-1]) not in self.pieces.joined
            ids = self[word[:-1]] + self[word[-1]] if apart else self.encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def fits(self, pair: int) -> bool:
        """Whether the second piece of ``pair`` may follow the first; the answer is kept."""
        if len(self.fitting) >= self.pieces.remembered:
            self.fitting.clear()
        left, right = divmod(pair, 1 << 20)
        self.fitting[pair] = self.pieces.survives(self.text_of.get(left, ""), self.text_of[right])
        return self.fitting[pair]

    def encode(self, word: str) -> tuple[int, ...]:
        # The last token of each prefix. 0, the unknown piece, is a character
        # without a piece: it is written as bytes and merges with nothing, like a start.
        last = [-1 if char in self.pieces.ids else 0 for char in word]
        last.append(0)
        known = self.fitting.get
        for end, (number, length) in self.endings.iter(word):
            if last[end] < 0 and (before := last[end - length]) >= 0:
                pair = before << 20 | number
                fits = known(pair)
                if fits or fits is None and self.fits(pair):
                    last[end] = number
        ids, at = [], len(word) - 1
        while at >= 0:
            if last[at]:
                ids.append(last[at])
                at -= len(self.text_of[last[at]])
            else:
                ids.extend(self.pieces.byte_ids[b] for b in reversed(word[at].encode()))
                at -= 1
        return tuple(ids[::-1])


@lru_cache(maxsize=2)
def word_ids(model: bytes) -> WordIds:
    return WordIds(model)


def encode(text: str, model: bytes) -> list[int]:
    """Token ids of ``text``, without begin or end ids; none for an empty text."""
    if not text:
        return []
    table = word_ids(model)
    return list(chain.from_iterable(map(table.__getitem__, table.words.findall(SPACE + text.replace(" ", SPACE)))))


def decode(ids: list[int], model: bytes) -> str:
    return load(model).processor.decode(ids)


def encode_documents(docs: DataFrame, model: bytes | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) with ``ids`` (array of int) and ``decoded``, the text they decode to, per document.

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    stay repeated.
    """
    model = model or read_model()

    def make():
        def work(texts: list[str]) -> pd.DataFrame:
            ids = [encode(text, model) for text in texts]
            return pd.DataFrame({"ids": ids, "decoded": [decode(i, model) for i in ids]})
        return work

    return with_struct(docs, text_column(make, "ids array<int>, decoded string")("text"), keep or docs.columns)


def encoding_digests(docs: DataFrame, model: bytes | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id) with n_tokens, ids_sha256 and decoded_sha256 per document.

    The digests are taken where the ids are made, so the ids themselves never
    travel. They are of the decimal ids joined by commas, and of the decoded text.
    """
    model = model or read_model()

    def digest(text: str) -> tuple[int, str, str]:
        ids = encode(text, model)
        return (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                sha256(decode(ids, model).encode()).hexdigest())

    def make():
        return lambda texts: pd.DataFrame(map(digest, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_struct(docs, text_column(make, schema)("text"), keep or ["doc_id"])
