"""Groups by shared word pairs against a comparison of all sets."""

from __future__ import annotations

import random

from cohortlens.llm import word_pair_groups
from cohortlens.llm.word_pair_groups import group_documents


def expected(docs):
    sets = {}
    for doc, text in docs:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * common >= 80 * either and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {(doc, len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]

    def changed(words, n):
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        return " ".join(words)

    # One large family at all distances around the limit, short texts, copies and texts without words.
    docs = [(i, changed(base, rng.randrange(0, 14))) for i in range(1, 150)]
    docs += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one"), (205, "Été b"), (206, "été b"),
             (207, "a b c d e f"), (208, "a b c d e"), (209, "a b c d"), (210, "b a"), (211, "a b"), (212, "a b a b"), (2 ** 60, changed(base, 0))]
    rows = group_documents(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, row int")).collect()
    assert len(rows) == len(docs) and {tuple(r) for r in rows} == expected(docs)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = [(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "d e"), (None, None)]
    rows = group_documents(spark.createDataFrame(docs, schema)).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, rows), key=key) == sorted([(3, 2, 3, True), (3, 2, 3, True), (None, 2, 3, False), (None, 1, None, True), (None, 0, None, True)], key=key)
    assert group_documents(spark.createDataFrame([], schema)).collect() == []


def test_blocks_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(word_pair_groups, "BLOCK_ROWS", 16)
    rng = random.Random(5)
    sets = {row: sorted({(x if rng.random() > 0.1 else rng.randrange(100, 130)) for x in range(40)}) for row in range(1, 81)}
    group = {row: 1 if row < 30 else row for row in sets}
    crowded = spark.createDataFrame([(7, row, len(s), group[row]) for row, s in sets.items()], "band long, row long, n long, of long")
    held = spark.createDataFrame([*sets.items()], "row long, shingles array<long>")
    found = {tuple(r) for r in word_pair_groups.family_links(crowded, held).collect()}

    def joined(pairs):
        label = dict(group)
        for a, b in pairs:
            low, high = sorted((label[a], label[b]))
            label = {row: low if g == high else g for row, g in label.items()}
        return label

    close = lambda a, b: 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})
    want = joined((a, b) for a in sets for b in sets if a < b and close(a, b))
    assert joined(found) == want and 1 < len({*want.values()}) < 52
