"""Text-corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from tessera.llm import (automata, decontamination, grading, jaccard, licenses, packing,
                         pii, quality, repeats, secrets)

SYLLABLES = ["ta", "mo", "ri", "len", "dak", "su", "pel", "or", "vin", "hé"]


def prose(seed: int, n: int) -> str:
    """Made-up words from a few syllables, in sentences of nine."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def edited(text: str, seed: int, changes: int) -> str:
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    shared = prose(900, 70)
    texts = [prose(i, 120) for i in range(12)]
    texts += [texts[0], edited(texts[1], 1, 3), edited(texts[1], 2, 4), edited(texts[2], 3, 30)]
    texts += [prose(50, 60) + " " + shared + " " + prose(51, 60), shared + " " + prose(52, 80)]
    texts += [None, "", " \n\t ", "one", "one two three", "ha " * 300, "x" * 900, prose(60, 9000)]
    rows = list(enumerate(texts))
    return rows + [(None, texts[3]), (4, texts[4])]  # a null identifier and a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Further columns have the names that the operators use themselves.
    data = [(i, t, "k", 7, "r", None) for i, t in rows]
    return spark.createDataFrame(
        data, "doc_id long, text string, key string, n long, row string, measures string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_brute_force(docs, rows):
    starts: dict[bytes, int] = {}
    data = [(text or "").encode() for _, text in rows]
    for d in data:
        for i in range(len(d) - 199):
            starts[d[i:i + 200]] = starts.get(d[i:i + 200], 0) + 1
    expected = []
    for d in data:
        marks = bytearray(len(d))
        for i in range(len(d) - 199):
            if starts[d[i:i + 200]] > 1:
                marks[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, m in zip(d, marks) if not m)
        expected.append((len(d), sum(marks), kept))
    found = repeats.remove_repeats(docs, keep_first=False).select("repeats.*").collect()
    assert sorted((r.n_bytes, sum(b - a for a, b in r.spans), bytes(r.kept)) for r in found) == sorted(expected)


def test_one_copy_of_a_repeat_stays(spark):
    text = prose(1, 100)
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    kept = [len(r.repeats.kept) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(kept) == [0, 0, 0, 0, len(text.encode())]


def test_crowded_anchors_give_the_same(docs, monkeypatch):
    digest = lambda: sorted(bytes(r.kept) for r in repeats.remove_repeats(docs).select("repeats.kept").collect())
    plain = digest()
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert digest() == plain


def test_quality_measures_match_brute_force(docs, rows):
    def measure(text):
        ws = words(text)
        windows = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(twice))

    some = [r for r in rows if len(r[1] or "") < 5000]
    found = quality.score_quality(docs.where("text is null or length(text) < 5000")).collect()
    assert sorted(tuple(r.measures)[:5] for r in found) == sorted(measure(t) for _, t in some)
    assert all(r.kept == (r.measures.n_words >= 50) for r in found if "ha ha" not in (r.text or ""))


def test_rules_reject_symbols_and_keep_prose(spark):
    good = [(i, prose(i, 80)) for i in range(40)]
    bad = [(100 + i, prose(i, 80).replace(" ", "%%% ")) for i in range(6)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(40))


def test_similar_components_match_brute_force(docs, rows):
    sets = []
    for _, text in rows:
        ws = words((text or "").lower())
        sets.append({tuple(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))} if ws else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None),
                    default=None) for r in set(root)}
    expected = [(rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows))]
    found = jaccard.similar_components(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_links_in_blocks_connect_the_same(spark, monkeypatch):
    base = prose(5, 150)
    docs = spark.createDataFrame([(i, edited(base, i, i % 9)) for i in range(60)], "doc_id long, text string")
    find = lambda: sorted(map(tuple, jaccard.similar_components(docs).select("doc_id", "component_id").collect()))
    whole = find()
    monkeypatch.setattr(jaccard, "BLOCK_ELEMENTS", 1000)
    assert find() == whole


def test_common_passages_make_no_neighbours(spark, monkeypatch):
    common = [prose(900 + i, 30) for i in range(6)]
    docs = spark.createDataFrame([(i, f"{prose(i, 160)} {common[i % 6]} {common[(i + 1) % 6]}") for i in range(120)],
                                 "doc_id long, text string")
    graphs, real = [], jaccard.connected_components
    monkeypatch.setattr(jaccard, "connected_components", lambda links: graphs.append(links.count()) or real(links))
    assert all(r.component_id == r.doc_id for r in jaccard.similar_components(docs).collect())
    assert graphs[0] == 0


def test_benchmark_passages_are_found_despite_edits(spark, docs):
    items = [(i, prose(300 + i, 35)) for i in range(20)] + [(90, None), (91, ""), (92, "ta")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rng, leaks = random.Random(3), []
    for i, text in items[:20]:
        changed = list(text)
        for _ in range(int(len(text) * 0.05)):
            changed[rng.randrange(len(changed))] = rng.choice(["q", "", "Z"])
        leaks.append((1000 + i, prose(i, i * 5) + " " + "".join(changed)))
    dirty = spark.createDataFrame(leaks, "doc_id long, text string")
    clean = docs.select("doc_id", "text")
    assert decontamination.without_leaks(dirty, benchmark).count() == 0
    assert decontamination.without_leaks(clean, benchmark).count() == clean.count()
    assert decontamination.without_leaks(docs, benchmark.limit(0)).columns == docs.columns


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers.
    text = "Write to ana.b@mail.example.com or call +1 (555) 555-0400, card 4539 1488 0343 6467, host 10.0.0.300 or 10.0.0.30."
    docs = spark.createDataFrame([(1, text, 0), (None, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).select("doc_id", "found.*").collect()}
    assert tuple(found[1])[1:5] == (1, 1, 1, 1)
    clean = {r.doc_id: r for r in pii.redact_documents(docs).collect()}
    assert clean[1].text == "Write to [EMAIL] or call [PHONE], card [CARD], host 10.0.0.300 or [IP]."
    assert clean[1].n_chars == len(clean[1].text) and clean[None].text is None


def test_context_reveals_other_identifiers(spark):
    # Made-up card numbers; the last fails its check digit and only its context gives it away.
    def card(i: int) -> str:
        return next(n for n in (f"45391488{i:07d}{c}" for c in range(10)) if pii.luhn(n))

    wrong = card(99)[:-1] + str((int(card(99)[-1]) + 1) % 10)
    docs = spark.createDataFrame([(i, f"pay with card: {card(i)} today") for i in range(30)]
                                 + [(99, f"pay with card: {wrong} today")], "doc_id long, text string")
    more = {r.doc_id: r.more for r in pii.find_personal_data(docs).collect()}
    assert [(m.start, m.end) for m in more[99]] == [(15, 31)] and more[3] is None


def test_context_reaches_identifiers_of_new_shapes(spark):
    # Made-up addresses and identifiers.
    texts = [f"member contact: user{i}@mail.example.com now" for i in range(400)]
    texts += [f"member contact: AB{1234567 + i} holder" for i in range(40)]
    texts += ["number XY-7654321 holder", "number 20240101 of parts"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert {clean[i] for i in range(400, 440)} == {"member contact: [CONTEXT] holder"}
    assert clean[440] == "number [CONTEXT] holder"  # introduced only by values found before
    assert clean[441] == texts[441]


def test_secrets_and_their_format(spark):
    # Made-up credentials.
    rng = random.Random(1)
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOP234567", k=16))
    labelled = spark.createDataFrame([(key()[4:],) for _ in range(60)], "value string")
    text = f'password = "hunter22" {key()} {"0a" * 12} and {key()[4:]}7 with ordinary-words-like-these'
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs, labelled).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].base_sha256 == hashlib.sha256(b"").hexdigest() and found[2].spans == ""


def test_automaton_prefers_its_format():
    model = automata.infer_automaton(["AA99"] * 30 + ["AAA99"] * 30)
    assert model.likelihood("AA99") > model.likelihood("99AA")
    assert model.likelihood("") < 0


def test_grades_on_held_out_documents(spark):
    def text(i: int, grade: int) -> str:
        extra = {0: " vile rotten", 1: " !!! ??? !!!", 2: ""}[grade]
        return prose(i, 60) + extra + " " + prose(i + 5000, 20)

    rated = spark.createDataFrame([(text(i, i % 3), i % 3) for i in range(1500)], "text string, grade int")
    model = grading.learn_grades(rated, 3, steps=500)
    fresh = spark.createDataFrame([(i, text(9000 + i, i % 3)) for i in range(90)] + [(90, None)],
                                  "doc_id long, text string")
    graded = grading.grade_documents(fresh, model).orderBy("doc_id").collect()
    selected = sum((r.at_least[1] >= 0.5) == (r.doc_id % 3 == 2) for r in graded[:90])
    means = [sum(r.expected_grade for r in graded[g:90:3]) / 30 for g in range(3)]
    assert selected >= 85, selected
    assert means == sorted(means) and list(model.cuts) == sorted(model.cuts), means


def test_licenses(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted.\n"
           "1. Redistributions of source code must retain the above copyright notice.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n")
    texts = ["A line\nReleased under the MIT License.", bsd, bsd + "Neither the name of the copyright holder nor x.",
             "Licensed under the Apache License, Version 2.0.\nMore.", "No licence here.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.licenses for r in licenses.recognise_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["Apache-2.0"], [], [], []]


def test_license_headers_and_longer_notices(spark):
    gnu = ("This program is free software{0} you can redistribute it and/or modify\n * it under the terms of the GNU {1}"
           "General Public License as published by\n * the Free Software Foundation{2} either version {3} of the License, or\n"
           " * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted.\n"
           "1. Redistributions of source code must retain the above copyright notice.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n"
           "3. Neither the name of the University nor the names of its contributors may be used.")
    apache = ("you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n"
              "    http://www.apache.org/licenses/LICENSE-2.0\n")
    cases = [(gnu.format(":", "", ",", "3"), "GPL-3.0"), (gnu.format(";", "", ";", "2"), "GPL-2.0"),
             (gnu.format(";", "Lesser ", ";", "2.1"), "LGPL-2.1"), (gnu.format(":", "Affero ", ",", "3"), "AGPL-3.0"),
             (bsd, "BSD-3-Clause"), (apache, "Apache-2.0"),
             ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
             ("Mit Permission und einem License-Text.", None),
             ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright", "GPL-3.0")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = [r.licenses for r in licenses.recognise_licenses(docs).orderBy("doc_id").collect()]
    assert found == [[name] if name else [] for _, name in cases]


def test_labelled_licenses_and_common_notices(spark):
    boost = ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy.\n\n"
             "The copyright notices in the Software and this entire statement must be included.")
    zlib = ("This software is provided 'as-is'. Permission is granted to anyone to use this software for any purpose:\n"
            "1. The origin of this software must not be misrepresented; you must not claim it.")
    cases = [("// SPDX-License-Identifier: Apache-2.0\n#include <x>", ["Apache-2.0"]),
             ("/* Copyright 2020. SPDX-License-Identifier: BSD-3-Clause */", ["BSD-3-Clause"]),
             ("# Made for tests\n# SPDX-License-Identifier: GPL-3.0-or-later\nimport os", ["GPL-3.0"]),
             ("SPDX-License-Identifier: (MIT OR LGPL-2.1-only) AND 0BSD", ["0BSD", "LGPL-2.1", "MIT"]),
             ("Name: x\nLicense: MIT\nAuthor: y", ["MIT"]), ("License: to be decided", []),
             ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
              "MPL was not distributed with this file, You can obtain one.", ["MPL-2.0"]),
             ("Distributed under the Boost Software License, Version 1.0. (See the file.)", ["BSL-1.0"]),
             (boost, ["BSL-1.0"]), (zlib, ["Zlib"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
              ["CC-BY-SA-4.0"]),
             ("She asked for permission. MIT. Then Harvard.", []),
             ("word " * 200_000 + "\n\nReleased under the MIT License.", ["MIT"])]
    rows = [(text, "own") for text, _ in cases]
    docs = spark.createDataFrame(rows + rows, "text string, licenses string")
    found = [r.licenses for r in licenses.recognise_licenses(docs).collect()]
    assert found == [names for _, names in cases] * 2
    assert licenses.recognise_licenses(docs.limit(0)).count() == 0


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(70, "It's <|endoftext|> 5x!? “Ça” naïve… x" + " " + "y×2 " + "É, É. <|ENDOFTEXT|>")]
    extra = docs.sparkSession.createDataFrame(odd, "doc_id long, text string")
    packed = packing.pack_documents(docs.select("doc_id", "text").where("doc_id is not null")
                                    .dropDuplicates(["doc_id"]).union(extra),
                                    packing.read_definition(path), size=256).collect()
    import zlib
    import numpy as np
    texts = {i: t for i, t in [*rows, *odd] if i is not None}
    at = dict.fromkeys(texts, 0)
    for piece in sorted(packed, key=lambda p: (p.doc_id, p.start)):
        ids = [*tokenizer.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids, 1]
        part = np.array(ids[piece.start:piece.start + piece.length], "<u4")
        assert (piece.start, piece.doc_tokens) == (at[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(part.tobytes())
        at[piece.doc_id] += piece.length
    sequences: dict[int, list] = {}
    for piece in packed:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 256


def test_filters_keep_columns(docs):
    for kept in (quality.keep_good(docs), jaccard.keep_one_of_each(docs), pii.redact_documents(docs)):
        assert kept.columns == docs.columns and kept.count() > 0
