"""Find test items that leaked into training documents.

Items are indexed by their words with BM25 weights. Every passage of every
document is a query: an item is retrieved when its score reaches the least score
that a passage holding enough of the item could have, so retrieval loses no
leak. Weights are divided by that least score, which makes the threshold 1 for
all items.

Lists are cut into blocks of items with the largest weight of each block. A
batch of passages is first bounded by block, at once for all of them; passages
that could still reach the threshold walk the lists with block-max WAND. What it
returns is aligned with the passage word by word, so a word that was changed,
added or left out costs one word. Where an item marks its answer, the question
and the answer must both be there; any other item is judged as a whole. Items of
a few words are common phrases, so they must make up whole lines of the document
or be a question together with its marked answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import text_column
from cohortlens.session import materialize

WIDTH = 5
OVERLAP = 0.8
BLOCK = 4
# Items whose index is held by a task at a time; more items take more passes.
ITEMS_PER_PASS = 4_000
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters. Each sign is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W_{UNSPACED}]+")
ANSWER = re.compile(r"\n\s*(?:answer|a)\s*:", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def question_size(text: str) -> int:
    """How many of an item's words are its question: those before an answer mark, else three quarters."""
    if mark := ANSWER.search(text):
        return len(words_of(text[:mark.start()]))
    return -(-3 * len(words_of(text)) // 4)


def changes(part: list[str], words: list[str]) -> list[int]:
    """For every word of ``words``, the fewest words changed, added or left out in a run ending there that holds ``part``.

    Myers' bit-parallel approximate search: bit i of the vectors tells whether
    the count rises or falls from the first i words of ``part`` to one more.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(part):
        places[word] |= 1 << i
    every, last = (1 << len(part)) - 1, 1 << (len(part) - 1)
    rises, falls, count, counts = every, 0, len(part), []
    for word in words:
        same = places.get(word, 0)
        down = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        more, less = falls | (every & ~(across | rises)), rises & across
        count += bool(more & last) - bool(less & last)
        counts.append(count)
        more, less = more << 1 & every, less << 1 & every
        rises, falls = less | (every & ~(down | more)), more & down
    return counts


@dataclass
class Item:
    item_id: int
    words: list[str]
    question: int
    marked: bool

    @property
    def whole(self) -> bool:
        """Whether the item is judged as a whole; below two windows one other word can make it another question."""
        return not self.marked and len(self.words) >= 2 * WIDTH


class Index:
    """Blocked BM25 lists of one set of items."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        self.items = [Item(item_id, words, size := question_size(text), bool(ANSWER.search(text)) and 0 < size < len(words))
                      for item_id, text in items if (words := words_of(text or ""))]
        self.items.sort(key=lambda item: (len(item.words), item.item_id))
        # The most words that a leak can take up, with added ones.
        self.longest = max((len(item.words) + int((1 - OVERLAP) * len(item.words)) for item in self.items), default=1)
        mean = sum(len(item.words) for item in self.items) / max(1, len(self.items))
        spread = Counter(word for item in self.items for word in set(item.words))
        self.lists: dict[str, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for number, item in enumerate(self.items):
            weight = {}
            for word, n in Counter(item.words).items():
                idf = np.log(1 + (len(self.items) - spread[word] + 0.5) / (spread[word] + 0.5))
                weight[word] = idf * n * (k1 + 1) / (n + k1 * (1 - b + b * len(item.words) / mean))
            # A passage may lack a fifth of the words of each part that is judged, at worst the heaviest.
            parts = [len(item.words)] if item.whole else [item.question, len(item.words) - item.question]
            lacking = sum(int((1 - OVERLAP) * part + 1e-9) for part in parts)
            least = sum(sorted(weight.values())[:max(1, len(weight) - lacking)]) * (1 - 1e-9)
            for word, value in weight.items():
                self.lists[word][0].append(number)
                self.lists[word][1].append(value / least)
        self.lists = dict(self.lists)
        self.terms = {word: i for i, word in enumerate(self.lists)}
        self.tops = np.zeros((len(self.terms) + 1, -(-len(self.items) // BLOCK)), np.float32)
        for word, (numbers, weights) in self.lists.items():
            np.maximum.at(self.tops[self.terms[word]], np.array(numbers) // BLOCK, np.array(weights, np.float32))

    def retrieve(self, words: set[str]) -> list[int]:
        """Items that score 1 or more against a passage's words, by block-max WAND."""
        cursors = [[0, *self.lists[word], self.tops[self.terms[word]]] for word in words]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]])
            # The pivot is the first item that the lists up to it could lift to the threshold.
            reach, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                reach += cursor[3].max()
                if reach >= 1 - 1e-4:
                    pivot = cursor[1][cursor[0]]
                    break
            if pivot is None:
                break
            while place + 1 < len(cursors) and cursors[place + 1][1][cursors[place + 1][0]] == pivot:
                place += 1
            block = pivot // BLOCK
            if sum(cursor[3][block] for cursor in cursors[:place + 1]) < 1 - 1e-4:
                # No item of this block before the next list's can reach it.
                beyond = (block + 1) * BLOCK
                if place + 1 < len(cursors):
                    beyond = min(beyond, cursors[place + 1][1][cursors[place + 1][0]])
                target = max(beyond, pivot + 1)
            elif cursors[0][1][cursors[0][0]] == pivot:
                if sum(c[2][c[0]] for c in cursors[:place + 1]) >= 1:
                    found.append(pivot)
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors[:place + 1]:
                while cursor[0] < len(cursor[1]) and cursor[1][cursor[0]] < target:
                    cursor[0] += 1
            cursors = [cursor for cursor in cursors if cursor[0] < len(cursor[1])]
        return found

    def overlaps(self, number: int, words: list[str], held: set[tuple[str, ...]]) -> tuple[float, float]:
        """Share of the question's and of the answer's words that the passage ``words`` holds; ``held`` are its windows.

        Words count that lie in a window the passage holds too, wherever it
        stands, or else those left by the best alignment. An item judged as a
        whole has one share for both.
        """
        item = self.items[number]
        width, covered = min(WIDTH, len(item.words)), np.zeros(len(item.words), bool)
        for start in range(len(item.words) - width + 1):
            if tuple(item.words[start:start + width]) in held:
                covered[start:start + width] = True
        if item.whole:
            share = max(float(covered.mean()), 1 - min(changes(item.words, words)) / len(item.words))
            return share, share
        question, answer = covered[:item.question], covered[item.question:]
        shares = float(question.mean()) if len(question) else 1.0, float(answer.mean()) if len(answer) else 1.0
        if min(shares) >= OVERLAP or not item.marked or item.question < 2 * WIDTH:
            return shares
        before, after = changes(item.words[:item.question], words), item.words[item.question:]
        if len(after) >= 2 * WIDTH:
            aligned = 1 - min(before) / item.question, 1 - min(changes(after, words)) / len(after)
        else:
            # A short answer is found in many texts, so it counts in full and right after its question.
            ends = [count for i, count in enumerate(before, 1) if words[i:i + len(after)] == after]
            aligned = 1 - min(ends, default=item.question) / item.question, float(bool(ends))
        return max(shares, aligned, key=min)

    def stands_alone(self, number: int, words: list[str], first: int, edges: set[int]) -> bool:
        """Whether a short item is a passage of its own in ``words``, which start at word ``first`` of their text.

        ``edges`` are the places between words where a line of the text starts or ends.
        """
        item = self.items[number]
        size = len(item.words)
        return any(words[i:i + size] == item.words and (item.marked or {first + i, first + i + size} <= edges)
                   for i in range(len(words) - size + 1))

    def search(self, texts: list[str]) -> list[list[tuple[int, float, float]]]:
        """For every text the leaked items with both overlaps, by item."""
        known, absent = self.terms.get, len(self.terms)
        passages, tokens, all_words = [], [], []
        for place, text in enumerate(texts):
            words = words_of(text)
            all_words.append(words)
            numbers = np.fromiter((known(word, absent) for word in words), np.int64, len(words))
            # Passages overlap by the longest leak, so that one of them holds all of any leak.
            for start in range(0, max(1, len(words) - self.longest), self.longest):
                passages.append((place, start))
                tokens.append(np.unique(numbers[start:start + 2 * self.longest]))
        found: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        edges: dict[int, set[int]] = {}
        step = max(1, 16_000_000 // (2 * self.longest * max(1, self.tops.shape[1])))
        for first in range(0, len(passages), step):
            part = [terms if len(terms) else np.array([absent]) for terms in tokens[first:first + step]]
            bound = np.add.reduceat(self.tops[np.concatenate(part)], np.cumsum([0, *map(len, part[:-1])]), axis=0)
            for k in np.flatnonzero(bound.max(axis=1, initial=0) >= 1 - 1e-4).tolist():
                place, start = passages[first + k]
                words = all_words[place][start:start + 2 * self.longest]
                candidates = self.retrieve({word for word in words if word in self.terms})
                widths = {min(WIDTH, len(self.items[number].words)) for number in candidates}
                held = {tuple(words[i:i + width]) for width in widths for i in range(len(words) - width + 1)}
                if place not in edges and any(len(self.items[number].words) < WIDTH for number in candidates):
                    edges[place] = {0, *accumulate(len(words_of(line)) for line in texts[place].splitlines())}
                for number in candidates:
                    if len(self.items[number].words) < WIDTH and not self.stands_alone(number, words, start, edges[place]):
                        continue
                    question, answer = self.overlaps(number, words, held)
                    if min(question, answer) >= OVERLAP:
                        item_id = self.items[number].item_id
                        found[place][item_id] = max(found[place].get(item_id, (0.0, 0.0)), (question, answer))
        return [[(item_id, *shares) for item_id, shares in sorted(leaks.items())] for leaks in found]


def with_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks") -> DataFrame:
    """``docs`` with an array column ``name`` of (item_id, question_overlap, answer_overlap).

    Items are read to the driver ITEMS_PER_PASS at a time and each such index
    passes over the documents. The result of a pass is written before the next
    one starts, so a task holds one index at a time. Null and empty texts and items match nothing;
    rows with a null item_id are passed over.
    """
    spark = docs.sparkSession
    schema = "leaks array<struct<item_id:long,question_overlap:double,answer_overlap:double>>"
    kept = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-kept.count() // ITEMS_PER_PASS))
    result = docs.withColumn(name, F.array().cast(schema.partition(" ")[2]))
    for number in range(passes):
        part = kept.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(Index([tuple(row) for row in part.collect()]))

        def make(index=index):
            return lambda texts: pd.DataFrame({"leaks": index.value.search(texts)})

        result = result.withColumn(name, F.concat(name, text_column(make, schema)("text")["leaks"]))
        if number < passes - 1:
            result = materialize(result)
            index.unpersist()
    return result


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, question_overlap and answer_overlap for every leaked item of every document."""
    return (with_leaks(docs.select("doc_id", "text"), items).select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", "leak.*"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their own columns."""
    name = "_leaks"
    while name in docs.columns:
        name += "_"
    return with_leaks(docs, items, name).where(F.size(name) == 0).select(*docs.columns)
