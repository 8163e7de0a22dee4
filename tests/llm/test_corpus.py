"""Corpus operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillpoint.llm import files, id_files, language_model, licences, mixing, near_duplicates, order_minhash, packing, quality, url_filter, warc
from tillpoint.llm.components import connected_components
from tillpoint.llm.tokens import default_vocabulary

BASE = " ".join(f"w{i}" for i in range(60))
# Made up: copies, edits, ties, nulls, white space only, a very long text, licence notices and junk.
TEXTS = [
    BASE, BASE, BASE.upper().replace("W", "w"), BASE.replace("w30 ", "x30 "), BASE.replace("w10 w11", "w11 w10"), None, "", " \t\n\x0b ",
    "one", "one", "word " * 3000, " ".join(f"z{i * i}" for i in range(6000)), "línea\nlínea\n\nlínea b",
    "Some text here.\nReleased under the MIT License.", "### $$$ " * 20, "<|endoftext|> it's d'or é İI",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_id_files_hold_every_id_in_document_order(docs, tokenizer):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in id_files.token_id_files(docs, default_vocabulary()).collect()}
    start, want = 0, {}
    for i, text in enumerate(TEXTS):
        ids = ids_of(tokenizer, text)
        want[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert got == want


def test_id_files_that_are_cut_off_or_missing_are_errors(spark, docs, scratch_dir):
    manifest = id_files.write_id_files(docs, scratch_dir, default_vocabulary())
    assert id_files.read_id_files(spark, scratch_dir, manifest).count() == len(TEXTS)
    gone = spark.createDataFrame([("gone.ids", 99, 0, 1, 1)], manifest.schema)
    with pytest.raises(FileNotFoundError, match="gone.ids"):
        id_files.read_id_files(spark, scratch_dir, manifest.union(gone)).count()
    # Deliberately damaged for the test.
    file = Path(scratch_dir, manifest.first().file)
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(Exception, match="does not hold"):
        id_files.read_id_files(spark, scratch_dir, manifest).count()


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    ids = np.random.default_rng(1).integers(0, 2**20, 70_001, dtype=np.uint32)
    content = b"".join(id_files.encode_file([5, None], [70_000, 1], ids, kind))
    docs, sizes, back = id_files.decode_file(content)
    assert docs == [5, None] and sizes == [70_000, 1] and (back == ids).all()
    assert id_files.decode_file(content[:-1]) is None


def test_packing_places_every_id_once(docs, tokenizer):
    rows = packing.pack_documents(docs, default_vocabulary(), with_ids=True).collect()
    texts, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length and crc(r.ids) == r.ids_crc32
        texts.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: [i for _, p in sorted(parts) for i in p] for d, parts in texts.items()} == {i: ids_of(tokenizer, t) for i, t in enumerate(TEXTS)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE


def test_patterns_cover_demand_close_to_the_least_number_of_sequences():
    demand = np.zeros(32, np.int64)
    # Filled without a gap: 100 of 11 + 11 + 10, 100 of 12 + 10 + 10, 38 of 16 + 16, 5 of 32.
    demand[[9, 10, 11, 15, 31]] = [300, 200, 100, 76, 5]
    plan = packing.cutting_patterns(demand)
    assert (sum(times * pattern for times, pattern in plan) == demand).all()
    assert all((pattern * np.arange(1, 33)).sum() <= 32 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= 243 * 1.01 + 2


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def near_duplicates_by_brute_force(texts, words):
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(len(found) - words + 1, min(len(found), 1)))}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, links)
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(docs, words):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, words).collect()}
    assert got == near_duplicates_by_brute_force(TEXTS, words)


def test_large_group_around_the_similarity_asked_for(spark, monkeypatch):
    # Small blocks, so that the group's leftover members meet in many of them.
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 1 << 13)
    draw = np.random.default_rng(3)
    texts = []
    for i in range(200):
        words = [f"w{j}" for j in range(100)]
        for j in draw.choice(100, draw.integers(2, 8), replace=False):
            words[j] = f"x{i}-{j}"
        texts.append(" ".join(words))
    expected = near_duplicates_by_brute_force(texts, 2)
    assert 10 < sum(kept for _, _, kept in expected.values()) < 190
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_signatures_that_agree_by_accident_hide_no_link(spark):
    # Made up: the signatures agree in every band, the band keys from the fourth on only.
    keys = {i: [i, i, i, *range(100, 97 + near_duplicates.BANDS)] for i in (1, 2)}
    sketches = spark.createDataFrame([(i, k, bytes(near_duplicates.BANDS * near_duplicates.ROWS)) for i, k in keys.items()],
                                     "doc_id long, bands array<long>, signature binary")
    members = spark.createDataFrame([(band, place, i, i, 1, 1000) for place, band in ((3, 100), (4, 101)) for i in (1, 2)],
                                    "band long, place int, doc_id long, component long, main long, bytes long")
    texts = spark.createDataFrame([(1, BASE), (2, BASE + " x")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates._outsiders(members, sketches, texts, 2, 80).collect()] == [(2, 1)]


def test_main_component_of_a_bucket_does_not_depend_on_the_order_of_its_members(spark):
    members = [(band, i, 3, band * 100 + i % 20) for band in range(20) for i in range(40)] + [(50, i, 3, 7 + (i > 1)) for i in range(5)] + [(60, 1, 3, 1)]
    for rows in (members, members[::-1]):
        found = near_duplicates._split_buckets(spark.createDataFrame(rows, "band long, doc_id long, n_shingles long, component long")).collect()
        assert len(found) == 805 and {(r.band, r.main) for r in found} == {(band, band * 100) for band in range(20)} | {(50, 8)}
        assert {(r.band, r.hub, r.hub_component) for r in found} <= {(band, i, part) for band, i, _, part in members}


def test_copies_with_repeated_or_null_ids_are_dropped(spark):
    rows = [(7, BASE), (7, BASE), (None, BASE), (5, BASE), (None, "other words"), (None, "other words"), (8, "a b c"), (8, "d e f"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(5, BASE), (None, "other words"), (8, "a b c"), (8, "d e f"), (9, None), (9, None)])


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7000, 7000), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_quality_counts_equal_brute_force(docs):
    for r in quality.keep_good(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_fences_follow_the_source(spark):
    prose, table = "plain words in a row make up this text number {}", "a | b | c | d | e | f | g{} | h | i"
    rows = [(i, prose.format(i), "en", "prose") for i in range(40)] + [(100 + i, table.format(i), "en", "tables") for i in range(40)]
    rows += [(99, table.format("x"), "en", "prose")]
    got = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept").collect()}
    assert got == {99}


def test_fingerprints_follow_order_and_edits(spark, docs):
    rows = {r.doc_id: r for r in order_minhash.fingerprints_under_edits(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1 > rows[3].near_next
    assert rows[5].near_edited == 1 and rows[5].fingerprint == ""
    words = [f"w{i}" for i in range(900)]
    moved = words[450:] + words[:450]
    texts = spark.createDataFrame([(" ".join(words), " ".join(moved), " ".join(words[:800] + ["x"] * 100))], "a string, b string, c string")
    for name in "abc":
        texts = order_minhash.with_fingerprint(texts, name, f"{name}_print")
    near, edited = texts.select(order_minhash.likeness("a_print", "b_print"), order_minhash.likeness("a_print", "c_print")).first()
    assert 0.4 < near < 0.95 and edited > 0.7


def test_licences_by_sentences_and_ordered_rules(spark, docs):
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert {d for d, found in got.items() if found} == {13} and got[13] == ["MIT"]
    bsd = [licences.SENTENCES[i][0] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = [(1, ". ".join(bsd)), (2, ". ".join(bsd[:3])), (3, bsd[3] + "."), (4, "We like the MIT license a lot.")]
    got = {r.doc_id: (r.licences, r.unmatched) for r in licences.recognise_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: (["BSD-3-Clause"], []), 2: (["BSD-2-Clause"], []), 3: ([], ["bsd-endorse"]), 4: ([], [])}


# The notices as their publishers print them, line breaks included; names and years are made up.
NOTICES = {
    "GPL-2.0-or-later": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Apache-2.0": """Copyright 2020 A. Person

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
""",
    "MIT": """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
""",
}


LATER = "as published by\n    the Free Software Foundation; either version {} of the License, or\n    (at your option) any later version.\n"
NOTICES |= {
    "GPL-2.0-only": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License version 2 as
    published by the Free Software Foundation.
""",
    "LGPL-2.1-or-later": """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License """ + LATER.format("2.1"),
    "AGPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License """ + LATER.format(3),
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
""",
}


def test_licence_tags_in_code(spark):
    # Made up: tags above code that starts in lower case, an older name, a plus sign, an unknown name and a mere mention.
    texts = {
        "// SPDX-License-Identifier: MIT\n#include <stdio.h>": ["MIT"], "x = 1\n# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0 */\nint x;": ["GPL-2.0-only"], "/* SPDX-License-Identifier: GPL-2.0+ */\nint x;": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: Nothing-1.0\nimport os": [], "the SPDX-License-Identifier names a licence like MIT": [],
    }
    rows = licences.recognise_licences(spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in rows} == texts


def test_published_notices_are_recognised_whole(spark):
    commented = {name: "/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\nint x;" for name, text in NOTICES.items()}
    rows = [(name, text) for texts in (NOTICES, commented) for name, text in texts.items()]
    for r in licences.recognise_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert (r.licences, r.unmatched) == ([r.doc_id], [])


def test_language_model_prefers_text_like_the_rest(spark):
    rows = [(i, "the cat sat on the mat and the dog sat on the rug") for i in range(5)] + [(9, "rug the on dog mat cat the"), (10, None)]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_vocabulary()).collect()}
    assert got[0].perplexity < got[9].perplexity and got[10].perplexity is None and got[10].n_tokens == 0


def test_urls_by_rules_and_listed_hosts(spark):
    urls = ["http://a.NET/x", "https://example.net/en/1", "ftp://org/fr/", "http://x.bad.com/?a=://b", "bad.com", None, "http://notbad.com", "http://a.net", "http://a.net?/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, spark.createDataFrame([("BAD.com",), (None,)], "host string")).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("example.net", "/en/1", "example.net/en/", "allow"), 2: ("org", "/fr/", "org/fr/", "allow"),
                   3: ("x.bad.com", "/", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("notbad.com", "", None, "allow"),
                   7: ("a.net", "", None, "allow"), 8: ("a.net", "", None, "allow")}


def test_archives_round_trip_and_refuse_damage(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a b/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()}
    assert got == {0: (9, "response", None), 1: (9, "revisit", 0), 2: (0, "response", None), 3: (0, "revisit", 2), 4: (300_000, "response", None)}
    records = [warc.make_record(i, "http://a/", f"<p>{i} some text {i * i}</p>".encode() * 9, None, "2026-01-01T00:00:00Z") for i in range(3000)]
    content = b"".join(warc.encode_archive(records))
    assert content[:4] == warc.DICTIONARY_MAGIC.to_bytes(4, "little") and list(warc.decode_archive(content)) == records
    with pytest.raises(ValueError):
        list(warc.decode_archive(content[:-5]))
    with pytest.raises(ValueError):
        warc.parse_record(records[0].replace(b"some", b"same"))


@pytest.mark.parametrize("common", [1, 10_000])
def test_archives_keep_every_row_of_repeated_and_missing_page_ids(spark, monkeypatch, common):
    monkeypatch.setattr(warc, "COMMON", common)
    # Made up: page 5 with two payloads, equal rows, one payload on most pages, pages without an id.
    rows = [(5, "A"), (5, "Bbbb"), (1, "A"), (1, "A"), (None, "A"), (None, "only"), (None, "only"), *((i, "") for i in range(10, 40))]
    pages = spark.createDataFrame([(i, f"http://a/{n}", h, 1) for n, (i, h) in enumerate(rows)], "page_id long, url string, html string, first int")
    folder = files.new_folder(spark, "archives")
    got = warc.read_archives(spark, folder, warc.write_archives(pages, folder), with_payload=True).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    want = [(5, "A", "revisit", 1), (5, "Bbbb", "response", None), (1, "A", "response", None), (1, "A", "revisit", 1), (None, "A", "revisit", 1),
            (None, "only", "response", None), (None, "only", "response", None), (10, "", "response", None), *((i, "", "revisit", 10) for i in range(11, 40))]
    assert sorted(((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        ((i, digest(h), kind, first) for i, h, kind, first in want), key=str)
    assert {bytes(r.payload) for r in got if r.record_type == "response"} == {h.encode() for _, h in rows}


def test_language_model_scores_documents_without_an_id(spark):
    rows = [(None, "some words here"), (None, "others"), (4, "some words here"), (4, None)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_vocabulary()).collect()
    assert sorted((r.doc_id is None, r.n_tokens > 0) for r in got) == [(False, False), (False, True), (True, True), (True, True)]


def test_mixture_meets_weights_and_limits(spark):
    rows = [(i, "word " * 20, "big" if i < 3000 else f"small{i % 3}") for i in range(4200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    total = mixed.count()
    for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.first("mix_weight").alias("w"), F.max("mix_pass").alias("p"), F.countDistinct("doc_id").alias("d")).collect():
        assert abs(r.n / total - r.w) < 0.01 and r.p <= 1 and r.d == (3000 if r.source == "big" else 400)
    half = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=42_000)
    assert abs(half.count() * 20 / 42_000 - 1) < 0.02
    assert mixing.entropy(mixing.tempered_weights([90, 10], mixing.find_exponent([90, 10], 50, 9, 0.5))) == pytest.approx(0.5, abs=1e-6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    results = [
        packing.pack_documents(none, default_vocabulary()), near_duplicates.near_duplicates(none), quality.keep_good(none), mixing.mix_sources(none),
        order_minhash.fingerprints_under_edits(none), licences.recognise_licences(none), language_model.score_documents(none, default_vocabulary()),
        id_files.token_id_files(none, default_vocabulary()), warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "net", "/")], spark.createDataFrame([], "host string"))]
    assert [df.count() for df in results] == [0] * len(results)
