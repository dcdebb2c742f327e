"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (benchmark_leaks, compression_quality, language_id, license_scan, line_rules, personal_data,
                            piece_encoding, pieces, simhash_groups, token_counts, warc_bundles)

# Texts made up for the tests, odd ones included.
ODD = ["", None, " ", "\n\n", "a", "a\x00b", "▁x ▁", "<s> </s> <unk>", "日本語のテキスト", "🙂🙂 x", "é" * 50, "=" * 900 + "-" * 901, "a" * 3000, " " * 700]
PROSE = ["The river runs past the old mill and on to the sea.", "Every morning the baker opens the shop before the sun is up.",
         "Nobody knew why the lamp on the pier was still burning.", "She wrote the letter twice and sent neither of them."]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def texts_of(spark, texts):
    # A column named like one that the operators use inside, to show that it does no harm.
    return frame(spark, [(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def noise():
    rng = random.Random(3)
    return ["".join(rng.choice("abcdefgh XYZ.,0123\n") for _ in range(rng.randint(1, 2500))) for _ in range(25)]


def test_token_counts_and_encoding_match_the_library(spark, noise):
    model = pieces.read_model()
    library = pieces.load(model).processor
    docs = texts_of(spark, ODD + PROSE + noise + PROSE)
    expected = {i: library.encode(text or "") for i, text in enumerate(ODD + PROSE + noise + PROSE)}
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, limit=100).collect()}
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(ids) for i, ids in expected.items()}
    assert all(r.over_limit == (r.n_tokens > 100) for r in counted.values())
    for row in piece_encoding.encode_documents(docs.drop("ids")).collect():
        assert row.ids == expected[row.doc_id]
        assert row.decoded == library.decode(expected[row.doc_id])
    for row in piece_encoding.encoding_digests(docs).collect():
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, expected[row.doc_id])).encode()).hexdigest()


def test_chunk_maps_compose_at_any_chunk_size(noise):
    model = pieces.read_model()
    library = pieces.load(model).processor
    texts = [text or "" for text in ODD] + noise
    small = token_counts.Transducer(model, max_states=300)  # also drops states on the way
    for chunk in (3, 50, 4096):
        assert small.count(texts, chunk).tolist() == [len(library.encode(text)) for text in texts]


def test_pattern_spans_equal_plain_searches(noise):
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    texts = noise + ["".join(rng.choice("a1.@-+ 2(5)") for _ in range(400)) for _ in range(200)]
    texts += ["a@b.c_d@e.f@g.h", "@@a@b", "1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, call +1 (555) 010-9999"]
    for text in texts:
        expected = sorted((m.start(), kind, m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
                          if personal_data.valid(kind, m.group()))
        assert personal_data.base_spans(text) == expected


def test_tagger_adds_other_spellings_and_leaves_prose_alone(spark):
    # All personal data here is made up.
    rng = np.random.default_rng(1)
    rows = [f"{PROSE[i % 4]} {personal_data.written(i % 5 - 1, rng)} {PROSE[(i + 1) % 4]}" for i in range(300)]
    tagger = personal_data.train(texts_of(spark, rows))
    docs = texts_of(spark, ["Call (372) 555-7739 after nine.", "Write to jo.doe@mail.example.com now.", *PROSE, *ODD])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert found[0].spans == "phone:5:19" and found[0].n_phone == 0
    assert found[1].spans == "email:9:32" and found[1].n_email == 1
    assert all(r.spans == "" for i, r in found.items() if i > 1)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, tagger).collect()}
    assert masked[1] == "Write to [EMAIL] now." and [masked[i + 6] for i in range(len(ODD))] == ODD


def test_archives_give_every_page_back(spark, tmp_path):
    big = "<p>" + "x" * 3_000_000
    pages = frame(spark, [(1, "http://a/1", "same"), (2, None, "same"), (3, "u\r\nX: y", "same"), (4, "u", None), (5, "u", ""),
                          (6, "u", big), (7, "u", "ü\r\n\r\n€"), (None, "u", "same")], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    index = warc_bundles.write_archives(pages, folder)
    got = {r.page_id: r for r in warc_bundles.read_archives(spark, folder).collect()}
    for row in pages.collect():
        payload = (row.html or "").encode()
        assert (got[row.page_id].payload_bytes, got[row.page_id].payload_digest) == (len(payload), warc_bundles.payload_digest(payload))
    assert {i: r.refers_to for i, r in got.items()} == {1: 3, 2: 3, 3: None, 4: 5, 5: None, 6: None, 7: None, None: None}
    place = index.where("page_id = 7").first()
    fields, block = warc_bundles.read_record(f"{folder}/{place.archive}", place.frame, place.offset)
    assert fields["WARC-Type"] == "response" and block.endswith("ü\r\n\r\n€".encode())


def test_leaks_are_found_whole_and_only_them(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.randint(12, 60))) for i in range(60)] + [(60, "Short one."), (61, None), (62, "")]
    docs = [(i, f"{text(200)} {items[i][1].upper()}, {text(90)}" if i % 2 else text(300)) for i in range(60)] + [(60, None), (61, "")]
    found = benchmark_leaks.find_leaks(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(60) if i % 2}
    index = benchmark_leaks.Index(items)
    for _, body in docs[:20]:  # block-max retrieval against scoring every item
        held = {word for word in benchmark_leaks.words_of(body) if word in index.terms}
        total = Counter()
        for word in held:
            total.update(dict(zip(*index.lists[word])))
        assert index.retrieve(held) == sorted(n for n, score in total.items() if score >= 1)


def test_a_changed_word_costs_a_leak_one_word(spark):
    # Made-up items; each copy has words replaced.
    rng = random.Random(12)
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(30))) for i in range(40)]
    question = "which of these old harbour towns was the first to light its pier by gas"
    items.append((40, f"{question}?\nAnswer: Milford"))
    copies = []
    for i, text in items[:40]:
        words = text.split()
        for place in [25] if i == 0 else rng.sample(range(30), 1 + i % 6):
            words[place] = "other"
        copies.append((i, f"{PROSE[0]} {' '.join(words)} {PROSE[1]}"))
    copies += [(40, f"{PROSE[0]} {question.replace('pier', 'quay')}? Answer: Milford"), (41, f"{question}? Answer: Dover"),
               (42, " ".join(" ".join([*text.split()[:20], *["other"] * 10]) for _, text in items[:5]))]
    found = benchmark_leaks.find_leaks(frame(spark, copies), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(41)}


def test_short_items_leak_only_as_passages_of_their_own(spark):
    items = [(0, "Yes"), (1, "past the old mill"), (2, "Two plus two?\nAnswer: four"), (3, "Why?\nA: rain")]
    docs = [(0, f"Yes, {PROSE[0]}"), (1, f"{PROSE[1]}\n- Yes.\n{PROSE[2]}"), (2, "Past the old mill!"), (3, f"{PROSE[1]} Why? A: rain. {PROSE[2]}"),
            (4, "Why a little rain?"), (5, f"{PROSE[3]} Two plus two? Answer: four"), (6, "Yes"), (7, "two plus two")]
    found = benchmark_leaks.find_leaks(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 3), (5, 2), (6, 0)}


def test_quality_and_language_on_held_out_rows(spark):
    rng = random.Random(4)
    talk = {"en": "the and that with from this have were which their would about".split(),
            "de": "der und nicht eine auch werden über nach durch wurde zwischen".split()}
    rows = []
    for i in range(900):
        lang = ("en", "de")[i % 2]
        body = " ".join(rng.choice(talk[lang]) for _ in range(60))
        rows.append((i, body if i % 3 else re.sub(" ", "*** ", body), lang, int(i % 3 > 0)))
    docs = frame(spark, rows + [(900, None, "en", 1), (901, "123 !?", None, 1)], "doc_id long, text string, lang string, quality int")
    held = F.col("doc_id") % 5 == 0
    languages = language_id.identify(docs, language_id.train(docs, ~held)).join(docs.where(held), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in languages if r.text) and all(0 <= r.score <= 1 for r in languages)
    assert {r.lang_pred for r in language_id.identify(docs.where("doc_id >= 900"), language_id.train(docs, ~held)).collect()} == {"und"}
    model = compression_quality.train(docs.drop("quality"), docs.select("doc_id", "quality"), ~held)
    rated = compression_quality.rate(docs, model).join(docs.where(held & (F.col("doc_id") < 900)).select("doc_id", "quality"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rated) >= 0.95 * len(rated)


def test_line_rules_against_plain_python(spark):
    rng = random.Random(6)
    texts = ODD + PROSE + [" ".join(PROSE), "\n".join(PROSE + ["home", "a | b | c | d", "SALE!! NOW!! BUY!!", PROSE[0]])]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "\t", "#", "|"]) for _ in range(300)) for _ in range(30)]
    for row in line_rules.judge(texts_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + n for i, window in enumerate(windows) if often[window] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    cleaned = line_rules.judge(texts_of(spark, [texts[len(ODD) + 5]])).first()
    assert cleaned.cleaned == "\n".join([*PROSE, PROSE[0]])


def test_covering_masks_miss_no_pair():
    masks = simhash_groups.covering_masks(2)
    assert all(any(not mask & (1 << i | 1 << j) for mask in masks) for i in range(64) for j in range(64))


def test_near_duplicate_groups_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash_groups, "PAIRED", 4)  # makes both ways of linking run
    rng = random.Random(8)
    seeds = [rng.getrandbits(63) for _ in range(12)]
    prints = {rng.choice(seeds) ^ sum({1 << rng.randrange(62) for _ in range(rng.randrange(5))}) for _ in range(500)}
    edges = simhash_groups.links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2)
    got = {r.node: r.component for r in simhash_groups.components(edges).collect()}
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (a ^ b).bit_count() <= 2)
            if low < group[a]:
                group[a], changed = low, True
    assert {p: got.get(p, p) for p in prints} == group


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"w{i % 97}{i % 31}" for i in range(4000))
    docs = texts_of(spark, ["", None, "One two", "one TWO", long, long + " end", PROSE[0]])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.group_documents(docs).collect()}
    assert got[0] == got[1] == ("0" * 16, 0) and got[3][1] == 2 and got[5][1] == 4 and got[6][1] == 6
    assert {r.doc_id for r in simhash_groups.keep_one_of_each(docs).collect()} == {0, 2, 4, 6}


def test_licenses_against_comparing_every_passage(spark):
    texts = ODD + PROSE + ["Intro.\nReleased under the MIT License.\nBye.", "licensed under cc by-nc 4.0", license_scan.MIT_GRANT.replace(" to ", "\nto "),
                           PROSE[0] + " license talk reserved for later", "All rights reserved.\nLicensed under the Apache License, Version 2.0."]
    expected = [[]] * (len(ODD) + 4) + [["MIT"], ["CC-BY-NC-4.0"], ["MIT"], [], ["Apache-2.0", "all-rights-reserved"]]
    got = {r.doc_id: [x.license for x in r.licenses] for r in license_scan.find_licenses(texts_of(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_empty_tables(spark):
    docs = frame(spark, [], "doc_id long, text string, lang string")
    items = frame(spark, [], "item_id long, text string")
    labels = frame(spark, [], "doc_id long, quality int")
    results = [token_counts.count_tokens(docs), piece_encoding.encode_documents(docs), line_rules.judge(docs),
               license_scan.find_licenses(docs), benchmark_leaks.find_leaks(docs, items), simhash_groups.group_documents(docs),
               personal_data.find_personal_data(docs, personal_data.train(docs)),
               language_id.identify(docs, language_id.train(docs, F.lit(True))),
               compression_quality.rate(docs, compression_quality.train(docs, labels, F.lit(True)))]
    assert [result.count() for result in results] == [0] * len(results)
