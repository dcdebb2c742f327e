"""Removing near-duplicates where doc_ids repeat or are missing, on small made-up rows."""

from __future__ import annotations

from cohortlens.llm import simhash_groups

MILL = "The river runs past the old mill and on to the sea."
BAKER = "Every morning the baker opens the shop before the sun is up."
LAMP = "Nobody knew why the lamp on the pier was still burning."


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, MILL), (1, MILL), (None, BAKER), (None, BAKER), (5, LAMP), (5, MILL), (None, LAMP)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash_groups.keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, MILL), (None, BAKER), (5, LAMP)], key=str)


def test_texts_that_share_an_id_are_not_linked_by_it(spark):
    docs = spark.createDataFrame([(5, LAMP), (5, MILL), (7, MILL), (3, LAMP), (9, BAKER)], "doc_id long, text string")
    groups = {(row.doc_id, row.component_id) for row in simhash_groups.group_documents(docs).collect()}
    assert groups == {(5, 3), (3, 3), (5, 5), (7, 5), (9, 9)}
