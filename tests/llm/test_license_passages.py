"""Licence statements inside longer passages, on small made-up texts."""

from __future__ import annotations

from cohortlens.llm import license_scan

STORY = "The river runs past the old mill and on to the sea, and nobody knows who built the pier."


def test_statements_inside_longer_passages_are_found_with_their_best_licence(spark):
    notice = license_scan.GNU_NOTICE.format
    cases = [
        ("2024 Example. All rights reserved.", ["all-rights-reserved"]),
        ("This project is released under the MIT License.", ["MIT"]),
        (f"{STORY} Licensed under CC BY-SA 4.0. {STORY} All rights reserved. {STORY}", ["CC-BY-SA-4.0", "all-rights-reserved"]),
        (f"{STORY} {license_scan.MIT_GRANT} {STORY}", ["MIT"]),
        (notice("program", "General", "2"), ["GPL-2.0"]),
        (f"{STORY} {notice('program', 'General', '3')} {STORY}", ["GPL-3.0"]),
        (f"{STORY}\n{notice('library', 'Lesser General', '2.1')}\n{STORY}", ["LGPL-2.1"]),
        (notice("program", "Affero General", "3").replace(" the ", "\n# the "), ["AGPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        (f"{STORY} All rights were reserved for the license holder of the library. {STORY}", []),
        ("All rights reserved. " * 3000, ["all-rights-reserved"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {row.doc_id: sorted(match.license for match in row.licenses) for row in license_scan.find_licenses(docs).collect()}
    assert found == {i: sorted(expected) for i, (_, expected) in enumerate(cases)}
