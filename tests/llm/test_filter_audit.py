"""The filter audit against filters that are applied one after another."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from cohortlens.llm.filter_audit import audit_filters


def expected(docs, labels):
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc), doc)
    parts = defaultdict(list)
    for doc, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc}
        marks = [row[1:] for row in labels if row[0] == doc]
        parts[source or ""].append((fails, any(m[0] == 1 for m in marks), any(m[1] == 1 for m in marks)))
    found, shares = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[0][name]], [r for r in left if not r[0][name]]
                shares[part, name] += len(gone)
                failing = [r[0] for r in rows if r[0][name]]
                found[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                                                     sum(r[1] for r in gone), sum(r[2] for r in gone))
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_every_order_and_step(spark):
    long = " ".join(f"w{i}" for i in range(300))
    docs = [(1, long, "a"), (2, long, "b"), (3, long, "a"), (4, None, "a"), (5, "", None), (6, long + " $", "a"), (7, "same " * 400, "b"),
            (8, "LOUD " * 250, "b"), (9, "a b " * 3, None), (10, long + "\n" + long.upper(), "a"), (11, "same " * 400, "a")]
    labels = [(1, 1, 0), (3, 1, 1), (3, 0, 0), (7, None, 1), (11, 1, None), (99, 1, 1)]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, source string, failures int")
    rows = [tuple(r) for r in audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()]
    assert len(rows) == 3 * 120 * 5 and set(rows) == expected(docs, labels)


def test_rows_without_an_id_and_empty_tables(spark):
    schema, marks = "doc_id long, text string, source string", spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "x", "a"), (5, "x", "a"), (None, "y", "b"), (None, "y", "b")], schema)
    alone = {r.part: r.removed for r in audit_filters(docs, marks).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert alone == {"a": 1, "b": 0}
    assert audit_filters(spark.createDataFrame([], schema), marks).collect() == []
