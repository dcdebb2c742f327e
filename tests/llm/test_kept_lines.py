"""Lines that the quality rules must keep or remove, made up for the test."""

from __future__ import annotations

from cohortlens.llm import benchmark_leaks, language_id, license_scan, line_rules

GOOD = ["# Installation", "It costs $5.", "AT&T won.", "Growth was 5%.", "if (a && b) {", "Prices: $5, $6 and $7.", "## What's new & why", "x < y || y > 3",
        "**Note** that this holds.", "Home is where the heart is.", "News", "The Great War", "Kontakt zur Stadt", "> He said so."]
BAD = ["Accept all cookies", "Home About Contact Products", "Share on Facebook", "Impressum", "Mentions légales", "Home | About | Contact", "a | b | c | d",
       "$$$ %% ### ***", "SALE!! NOW!! BUY!!", "Startseite - Produkte - Kontakt", "« Accueil »"]


def test_good_lines_stay_and_bad_ones_go(spark):
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(GOOD + BAD)], "doc_id long, text string")
    left = {row.doc_id: row.cleaned for row in line_rules.judge(docs).collect()}
    assert [line for i, line in enumerate(GOOD) if left[i] != line] == []
    assert [line for i, line in enumerate(BAD, len(GOOD)) if left[i]] == []


def test_leaks_in_texts_without_spaces(spark):
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    docs = [(1, "問題:日本の首都はどこですか。答え。"), (2, "日本の山はとても高いです。"), (3, "ข้อสอบ เมืองหลวงของประเทศไทยคืออะไร ครับ")]
    items = [(10, "日本の首都はどこですか"), (11, "เมืองหลวงของประเทศไทยคืออะไร")]
    found = benchmark_leaks.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (3, 11)}


def test_common_licence_statements(spark):
    cases = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Released under the GNU GPL v3.": "GPL-3.0",
        license_scan.ISC_GRANT: "ISC", license_scan.UNLICENSE: "Unlicense", license_scan.ZLIB_GRANT: "Zlib"}
    story = "The river runs past the old mill and on to the sea."
    docs = [(2 * i + n, text) for i, case in enumerate(cases) for n, text in enumerate([case, f"{story} {case} {story}"])]
    found = {r.doc_id: r.license for r in license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {2 * i + n: name for i, name in enumerate(cases.values()) for n in (0, 1)}


def test_fractions_and_powers_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the mill and the sea", "en"), (2, "die Mühle und das Meer", "de")], "doc_id long, text string, lang string")
    model = language_id.train(docs, docs.doc_id > 0)
    odd = spark.createDataFrame([(1, "½ ²"), (2, "½ the")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()}
    assert found == {1: "und", 2: "en"}
