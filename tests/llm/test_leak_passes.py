"""Many test items, looked for in several passes."""

from __future__ import annotations

from cohortlens.llm import benchmark_leaks


def test_passes_find_the_same_and_hold_one_index(spark, monkeypatch):
    phrase = lambda n: " ".join(f"word{n}x{i}" for i in range(12))
    items = spark.createDataFrame([(n, phrase(n)) for n in range(12)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {phrase(3)} after"), (2, f"{phrase(0)} and {phrase(11)}"), (3, "nothing"), (4, None)],
                                 "doc_id long, text string")
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_PASS", 4)
    found = benchmark_leaks.with_leaks(docs, items)
    assert {r.doc_id: sorted(leak.item_id for leak in r.leaks) for r in found.collect()} == {1: [3], 2: [0, 11], 3: [], 4: []}
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
