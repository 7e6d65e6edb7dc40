"""Corpus operators against brute-force versions and hand-worked answers; all texts are made up."""

import random
import re
import time
from collections import Counter
from datetime import datetime

from podium.llm import containment, grades, language, licences, personal_data, quality_rules, simhash, url_lists
from pyspark.sql import functions as F

rng = random.Random(1)
NAMES = ["stone", "river", "maple", "cloud", "ember", "frost", "grain", "haven", "ivory", "jolly", "karst", "lemon"]


def prose(n, words=NAMES):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(n))


def test_near_copies_form_the_groups_that_all_pairs_give(spark):
    base = [prose(200) for _ in range(6)]
    texts = base + base[:2] + [t.replace(" ", "  ", 3).upper() for t in base[:2]] + [f"{t} more" for t in base] + ["", None, "one", "two words"]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {i: simhash.text_fingerprint((t or "").encode()) for i, t, _ in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component for r in found if r.doc_id is not None} == group
    assert group[min(group)] != 100
    kept = {r.doc_id for r in simhash.keep_first_of_each_group(docs).collect()}
    assert kept == set(group.values()) | {None}


def test_near_copies_of_an_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_items_are_found_inside_long_documents(spark):
    items = [(i, prose(rng.randint(8, 90))) for i in range(30)] + [(90, None), (91, ""), (92, "two words"), (3, "Two  WORDS!")]
    docs = [(i, prose(3000)) for i in range(20)]
    docs = [(i, t[:5000] + " " + items[i][1].title() + ". " + t[5000:]) if i % 2 else (i, t) for i, t in docs]
    docs += [(50, None), (51, ""), (52, "two words")]
    found = containment.add_contained_items(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    expected = {
        (d, i) for d, text in docs for i, item in items
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    assert {(r.doc_id, hit.item) for r in found.collect() for hit in r.contained} == expected
    assert (1, 1) in expected and (52, 92) in expected and (0, 0) not in expected
    clean = containment.drop_containing(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_items_searched_in_several_blocks(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(12)) for i in range(20)], "item_id int, text string")
    texts = [(r.item_id, f"{prose(40)} {r.text} {prose(40)}") for r in items.collect()] + [(90, prose(90)), (91, None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    monkeypatch.setattr(containment, "ITEMS_AT_ONCE", 7)
    found = containment.add_contained_items(docs, items).collect()
    assert {(r.doc_id, *(hit.item for hit in r.contained)) for r in found} == {(i, i) for i in range(20)} | {(90,), (91,)}
    assert {r.doc_id for r in containment.drop_containing(docs, items).collect()} == {90, 91}


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["kato", "mivu", "sole"], "bb": ["wrzask", "pstryk", "chrzan"], "cc": ["øre", "blåbær", "gås"]}
    rows = [(i, prose(rng.randint(3, 40), words[name]), name) for i in range(150) for name in [rng.choice(list(words))]]
    model = language.learn_languages(spark.createDataFrame(rows[:100], "doc_id int, text string, lang string"))
    odd = [(900, None, None), (901, "", None), (902, "12 !?", None), (903, "x" * 100_000, None)]
    found = spark.createDataFrame(rows[100:] + odd, "doc_id int, text string, lang string").select(
        "*", language.predicted_language(model, F.col("text")).alias("found")).collect()
    assert all(r.found.language == r.lang for r in found if r.lang)
    assert [r.found.language for r in found if r.doc_id in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.found.score <= 1 for r in found)
    assert language.learn_languages(spark.createDataFrame([], "text string, lang string")) is None


def test_codewords_of_many_languages_lie_apart():
    code = language.codewords(30)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 12


def test_text_measures_equal_counting_by_hand(spark):
    texts = [None, "", " \n\t ", "a b c a b c a b c", "x\nx\n x\n\n\nx", "é # $ é # $ |", "one two", prose(400), "ha " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    trusted = spark.createDataFrame([(7,), (None,)], "doc_id int")
    for row in quality_rules.apply_quality_rules(docs, trusted).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_clean_texts_of_a_language_with_few_trusted_ones_are_kept(spark):
    words = {"aa": NAMES, "bb": ["kato", "mivu", "sole", "pira", "dunu", "rafe", "gilo"], "cc": ["wrzask", "pstryk", "chrzan"]}
    rows = [(i, prose(220, words[lang]), lang) for i, lang in enumerate(["aa"] * 200 + ["bb"] * 200 + ["cc"] * 20)]
    rows += [(900 + i, " ".join(f"{w}###" for w in prose(220, words["bb"]).split()), "bb") for i in range(10)]
    trusted = spark.createDataFrame([(i,) for i in [*range(150), *range(200, 230)]], "doc_id int")
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = quality_rules.apply_quality_rules(docs, trusted, group="lang").collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == set(range(900, 910))
    assert {r.log_ratio for r in found if 400 <= r.doc_id < 420} == {0}


def test_verdicts_do_not_depend_on_how_rows_are_dealt(spark):
    rows = [(i, prose(60) + " ###" * (i % 7 == 0) * 40, "aa") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    trusted = docs.where("doc_id % 7 > 2").select("doc_id")
    found = [sorted(map(tuple, quality_rules.apply_quality_rules(table, trusted, group="lang").collect()))
             for table in (docs.coalesce(1), docs.repartition(7, "text"))]
    assert found[0] == found[1]


def test_personal_data_of_fixed_form_and_from_context(spark):
    rows = [(i, f"Please note the account: +1 555 555 01{i:02d} today.") for i in range(8)]
    rows += [(20, "His account: 9982-1177 is closed."), (21, "in 2024 and 123456 items"), (22, None), (23, ""),
             (24, "👍 a@b.c.d_e@f.g 1.2.3.4.5.6.7.8 999.1.1.1"), (25, "4111 1111 1111 1111, 4111 1111 1111 1112"), (26, "1-" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.span_list(F.concat("spans", "more")).alias("s")).collect()}
    assert found[3] == "phone:25:40" and found[20] == "other:13:22"
    assert found[24] == "email:2:9,email:9:15,ip:16:23,ip:24:31" and found[25] == "card:0:19"
    assert {found[i] for i in (21, 22, 23, 26)} == {""}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[20] == "His account: <other> is closed." and masked[22] is None


def test_words_in_prose_do_not_hide_what_follows_a_pattern(spark):
    # Numbers and names are made up for the test.
    rows = [(i, f"Please note the account: +1 555 555 01{i:02d} today.") for i in range(8)]
    rows += [(20, "His account: 9982-1177 is closed.")] + [(30 + i, f"By account of {i} guests, no account was kept.") for i in range(40)]
    # A pattern that mostly stands before ordinary words announces nothing.
    rows += [(100 + i, f"The ticket: +1 555 556 01{i:02d} today.") for i in range(8)] + [(120, "His ticket: 7741-2210 is closed.")]
    rows += [(130 + i, f"For {i} guests the ticket: none.") for i in range(10)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("size(more) > 0")
    assert [(r.doc_id, r.more[0].value) for r in found.collect()] == [(20, "9982-1177")]


def test_patterns_are_learned_from_texts_without_digits_too(spark):
    # Addresses and names are made up for the test.
    rows = [(i, f"Write to the contact: {name}@example.org today.") for i, name in enumerate(["ann", "bo", "cy", "di"])]
    rows += [(20, "His contact: bo-7741-x was closed.")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("size(more) > 0")
    assert [(r.doc_id, r.more[0].value) for r in found.collect()] == [(20, "bo-7741-x")]


def test_spans_belong_to_texts_not_to_keys(spark):
    # Numbers and names are made up for the test. Extra columns have names that might clash.
    rows = [(i, f"Please note the account: +1 555 555 01{i:02d} today.", 1, 2) for i in range(8)]
    rows += [(20, "His account: 9982-1177 is closed.", 1, 2)] * 2 + [(20, "Nothing to see in other harmless text.", 1, 2)]
    rows += [(None, "account: jo_b7", 1, 2), (30, "Her account: x9, then account: closed", 1, 2)]
    docs = spark.createDataFrame(rows, "digest int, text string, row int, _key int")
    found = sorted((r.digest or 0, personal, r.n) for r in personal_data.find_personal_data(docs, "digest").select(
        "digest", personal_data.span_list("more").alias("s"), F.size("more").alias("n")).collect() for personal in [r.s] if r.digest not in range(8))
    assert found == [(0, "other:9:14", 1), (20, "", 0), (20, "other:13:22", 1), (20, "other:13:22", 1), (30, "other:13:15", 1)]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(r.text for r in masked.where("digest = 20 or digest is null").collect()) == [
        "His account: <other> is closed."] * 2 + ["Nothing to see in other harmless text.", "account: <other>"]


def test_a_text_full_of_addresses_takes_seconds(spark):
    text = " ".join(f"u{i}@x.org" for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    began = time.monotonic()
    row = docs.withColumn("spans", personal_data.fixed_forms(F.col("text"))).select(F.size("spans").alias("n"), F.element_at("spans", -1)["end"].alias("end")).first()
    assert (row.n, row.end) == (100_000, len(text))
    assert time.monotonic() - began < 60


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("l", "bad.org", True, day(5)), ("l", "bad.org", False, day(10)), ("l", "bad.org", True, day(20)),
         ("m", "x.bad.org", True, day(1)), (None, "ok.org", True, day(1))],
        "list string, domain string, listed boolean, since timestamp")
    captures = [
        (1, "http://www.BAD.org/a", day(4)), (2, "http://www.bad.org:80/", day(5)), (3, "https://u@bad.org", day(10)),
        (4, "http://bad.org./", day(25)), (5, "http://x.bad.org", day(25)), (6, "http://notbad.org", day(25)),
        (7, None, day(25)), (8, "http://bad.org", None), (9, "http://ok.org", day(9)),
    ]
    judged = url_lists.judge_captures(spark.createDataFrame(captures, "page_id int, url string, fetched timestamp"), changes)
    assert {r.page_id: r.domain for r in judged.collect()} == {
        1: None, 2: "bad.org", 3: None, 4: "bad.org", 5: "x.bad.org", 6: None, 7: None, 8: None, 9: None}


def test_hosts_of_addresses(spark):
    urls = {
        "http://[2001:DB8::1]/a": ("[2001:db8::1]", ["[2001:db8::1]"]), "http://u:p@[::1]:80": ("[::1]", ["[::1]"]),
        "ftp://10.1.2.3:21/x": ("10.1.2.3", ["10.1.2.3"]), "http://a.b.org?q": ("a.b.org", ["a.b.org", "b.org", "org"]),
        "http://[": (None, None), "no url": (None, None),
    }
    host = url_lists.host_of(F.col("url"))
    found = spark.createDataFrame([(url,) for url in urls], "url string").select("url", host.alias("h"), url_lists.domains_of(host).alias("d"))
    assert {r.url: (r.h, r.d) for r in found.collect()} == urls


def test_grades_of_held_out_texts(spark):
    def text(grade):
        return prose(60) + ["  nasty awful", " ### *** ###", " fine"][grade] + " " + prose(20)

    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id int, text string, grade int")
    model = grades.learn_grades(docs.drop("grade"), docs.where("doc_id < 450").select("doc_id", "grade"))
    found = docs.select("*", grades.predicted_grade(model, F.col("text"), 2).alias("p")).where("doc_id >= 450").collect()
    held_out = [r for r in found if r.grade is not None]
    assert sum(round(r.p.expected_grade) == r.grade for r in held_out) > 0.95 * len(held_out)
    assert len(found) == 152 and (model.thresholds[1:] > model.thresholds[:-1]).all()


def test_grades_do_not_depend_on_how_rows_are_dealt(spark):
    docs = spark.createDataFrame([(i, prose(20) + " bad" * (i % 2)) for i in range(100)], "doc_id int, text string")
    ratings = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("grade"))
    # Of several ratings of one document the lowest counts.
    more = ratings.union(ratings.where("grade = 0").withColumn("grade", F.lit(1)))
    models = [grades.learn_grades(docs.coalesce(1), ratings), grades.learn_grades(docs.repartition(5, "text"), more)]
    assert (models[0].weights == models[1].weights).all() and models[0].first == models[1].first


def test_licences_by_their_sentences(spark):
    grant = licences.SENTENCES["mit-grant"][0]
    texts = [
        "Intro.\nReleased under the MIT License.", f"MIT License\n\n{grant}.\n\n{licences.SENTENCES['as-is'][0].upper()}.",
        "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
        "A licence to print money.", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
    ]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.rule, r.times) for r in found) == [
        (0, "mit-reference", 1), (1, "mit-full-text", 1), (2, "apache-2.0-notice", 1), (6, "cc-by-nc-4.0-reference", 2)]


MIT_TEXT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
BSD_THIRD = """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
GPL_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def test_licences_named_without_the_word(spark):
    texts = ["The data is released under CC0 1.0.", "This work is available under CC BY 4.0.", "Published under GPLv3."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "CC0-1.0"), (1, "CC-BY-4.0"), (2, "GPL-3.0-only")]


def test_licences_as_published(spark):
    texts = {
        MIT_TEXT: "mit-text", "MIT License\n\n" + MIT_TEXT: "mit-full-text", " ".join(MIT_TEXT.split()[5:]): "mit-text",
        BSD_TEXT: "bsd-2-clause-text", BSD_TEXT + BSD_THIRD: "bsd-3-clause-text", GPL_NOTICE: "gpl-3.0-notice",
        GPL_NOTICE.replace("General", "Affero General"): "agpl-3.0-notice",
        GPL_NOTICE.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2"): "gpl-2.0-notice",
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "mit-reference",
        "This project is not licensed under the MIT License.": None,
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "mpl-2.0-notice",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc-text",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.':
            "apache-2.0-header",
        "This is free and unencumbered software released into the public\ndomain.\n\nTHE SOFTWARE COMES WITHOUT WARRANTY.": "unlicense-text",
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and "
        "redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin of this software": "zlib-text",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0-reference",
        "The code is released under the Eclipse Public License 2.0.": "epl-2.0-reference",
    }
    docs = spark.createDataFrame([(text,) for text in texts], "doc_id string").withColumn("text", F.col("doc_id"))
    found = [(r.doc_id, r.rule) for r in licences.find_licences(docs).collect()]
    assert sorted(found) == sorted((text, rule) for text, rule in texts.items() if rule)
