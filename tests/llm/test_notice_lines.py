"""Boilerplate notices against prose that mentions them, on made-up lines."""

from __future__ import annotations

from cohortlens.llm import line_rules

STORY = "The council met on Monday to discuss the old harbour and what should become of its empty sheds. "


def test_notices_go_and_long_lines_that_mention_them_stay(spark):
    article = f"{STORY}One member asked who had read the privacy policy of the new ferry line. Nobody had, it turned out. " \
              "The baker then spoke for an hour about bread, boats and the price of both in winter."
    notices = ["Read our Privacy Policy and Terms of Service.", "Please enable JavaScript to view this page.",
               "By using this site you agree to the storing of cookies on your device as described in our cookie policy.",
               "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore magna "
               "aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo consequat."]
    docs = spark.createDataFrame([(1, article), (2, "\n".join([article, *notices]))], "doc_id long, text string")
    rows = {row.doc_id: row for row in line_rules.judge(docs).collect()}
    assert rows[1].kept and rows[1].lost_share == 0
    assert rows[1].cleaned == rows[2].cleaned == article
