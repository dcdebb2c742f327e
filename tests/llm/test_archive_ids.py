"""Archives of pages whose ids are large or repeat, on small made-up rows."""

from __future__ import annotations

from collections import Counter

from cohortlens.llm import warc_bundles

LARGE = 2 ** 60


def test_large_and_repeated_ids_keep_payloads_and_references(spark, tmp_path):
    rows = [(LARGE + 1, "same"), (LARGE + 3, "same"), (None, "same"), (7, "one"), (7, "two"), (9, "one"), (7, "one"), (LARGE + 3, "same")]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string").coalesce(1)
    folder = str(tmp_path / "archives")
    assert Counter(r.page_id for r in warc_bundles.write_archives(pages, folder).collect()) == Counter(i for i, _ in rows)
    digest = {html: warc_bundles.payload_digest(html.encode()) for _, html in rows}
    expected = Counter([(LARGE + 1, digest["same"], LARGE + 3), (LARGE + 3, digest["same"], None), (None, digest["same"], None),
                        (7, digest["one"], 9), (7, digest["two"], None), (9, digest["one"], None), (7, digest["one"], 9), (LARGE + 3, digest["same"], None)])
    got = warc_bundles.read_archives(spark, folder).collect()
    assert Counter((r.page_id, r.payload_digest, r.refers_to) for r in got) == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
