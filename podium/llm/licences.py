"""Recognises licences by the sentences of their notices and the order these come in."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_GRANT = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
    "any later version.")


def _gnu_grants(name: str, version: str) -> list[str]:
    return [_GNU_GRANT.format(what=what, name=name, version=version) for what in ("program", "library", "software", "file")]


#: Licences by the names that references and headings give them.
NAMES = {
    "mit": ["MIT License", "MIT licence", "MIT"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache 2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "gpl-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "lgpl-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0", "LGPLv3"],
    "lgpl-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1", "LGPLv2.1"],
    "agpl-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPL-3.0", "AGPLv3"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0"],
    "bsd-3-clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License"],
    "bsd-2-clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License"],
    "isc": ["ISC License", "ISC"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"],
    "unlicense": ["Unlicense"],
    "zlib": ["zlib License"],
    "bsl-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "epl-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL-2.0"],
}

#: Passages as published, each with its forms; the forms of one passage have equally many sentences.
SENTENCES = {
    f"{licence}-name": [f"Licensed under the {name}" for name in names] for licence, names in NAMES.items()
} | {
    "mit-grant": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    ],
    "as-is": [
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    ],
    "isc-grant": [
        f"""Permission to use, copy, modify, {both} distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
        for both in ("and/or", "and")
    ],
    "bsd-grant": [
        """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    ],
    "bsd-source": [
        """Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.""",
    ],
    "bsd-binary": [
        """Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.""",
    ],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "bsd-endorsement": [
        """Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.""",
    ],
    "unlicense-title": ["This is free and unencumbered software released into the public domain."],
    "zlib-title": [
        """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    ],
    "bsl-1.0-title": [
        """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:""",
    ],
    "apache-2.0-header": [
        """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    ],
    "apache-2.0-condition": ["You may not use this file except in compliance with the License."],
    "mpl-2.0-header": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "gpl-grant": _gnu_grants("General Public License", "3"),
    "gpl-2.0-grant": _gnu_grants("General Public License", "2"),
    "lgpl-3.0-grant": _gnu_grants("Lesser General Public License", "3"),
    "lgpl-2.1-grant": _gnu_grants("Lesser General Public License", "2.1"),
    "agpl-3.0-grant": _gnu_grants("Affero General Public License", "3"),
    "gpl-no-warranty": [
        f"""This {what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
        for what in ("program", "library", "software", "file")
    ],
    "apache-2.0-title": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"],
    "gpl-3.0-title": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "gpl-2.0-title": ["GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"],
    "lgpl-3.0-title": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "lgpl-2.1-title": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"],
    "agpl-3.0-title": ["GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"],
    "mpl-2.0-title": ["Mozilla Public License Version 2.0"],
}
SENTENCES["mit-name"] += ["The MIT License", "MIT License", "The MIT License (MIT)"]

#: Rules as (licence, rule, passages in order). Earlier rules take the sentences they match.
RULES = [
    ("MIT", "mit-full-text", ["mit-name", "mit-grant", "as-is"]),
    ("MIT", "mit-text", ["mit-grant", "as-is"]),
    ("ISC", "isc-text", ["isc-grant"]),
    ("BSD-4-Clause", "bsd-4-clause-text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("BSD-3-Clause", "bsd-3-clause-text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", "bsd-2-clause-text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", "gpl-3.0-notice", ["gpl-grant", "gpl-no-warranty"]),
    ("GPL-2.0-or-later", "gpl-2.0-notice", ["gpl-2.0-grant", "gpl-no-warranty"]),
    ("LGPL-3.0-or-later", "lgpl-3.0-notice", ["lgpl-3.0-grant", "gpl-no-warranty"]),
    ("LGPL-2.1-or-later", "lgpl-2.1-notice", ["lgpl-2.1-grant", "gpl-no-warranty"]),
    ("AGPL-3.0-or-later", "agpl-3.0-notice", ["agpl-3.0-grant", "gpl-no-warranty"]),
    ("Apache-2.0", "apache-2.0-header", ["apache-2.0-header"]),
    ("Apache-2.0", "apache-2.0-notice", ["apache-2.0-name", "apache-2.0-condition"]),
    ("MPL-2.0", "mpl-2.0-notice", ["mpl-2.0-header"]),
    ("GPL-3.0-or-later", "gpl-3.0-grant", ["gpl-grant"]),
    ("GPL-2.0-or-later", "gpl-2.0-grant", ["gpl-2.0-grant"]),
    ("LGPL-3.0-or-later", "lgpl-3.0-grant", ["lgpl-3.0-grant"]),
    ("LGPL-2.1-or-later", "lgpl-2.1-grant", ["lgpl-2.1-grant"]),
    ("AGPL-3.0-or-later", "agpl-3.0-grant", ["agpl-3.0-grant"]),
] + [
    (licence, f"{name}-{kind}", [f"{name}-{passage}"])
    for licence, name in [
        ("MIT", "mit"), ("GPL-3.0-only", "gpl-3.0"), ("GPL-2.0-only", "gpl-2.0"), ("LGPL-3.0-only", "lgpl-3.0"),
        ("LGPL-2.1-only", "lgpl-2.1"), ("AGPL-3.0-only", "agpl-3.0"), ("Apache-2.0", "apache-2.0"), ("MPL-2.0", "mpl-2.0"),
        ("BSD-3-Clause", "bsd-3-clause"), ("BSD-2-Clause", "bsd-2-clause"), ("ISC", "isc"),
        ("CC-BY-NC-4.0", "cc-by-nc-4.0"), ("CC-BY-4.0", "cc-by-4.0"), ("CC-BY-SA-4.0", "cc-by-sa-4.0"), ("CC0-1.0", "cc0-1.0"),
        ("Unlicense", "unlicense"), ("Zlib", "zlib"), ("BSL-1.0", "bsl-1.0"), ("EPL-2.0", "epl-2.0")]
    for kind, passage in (("text", "title"), ("reference", "name")) if f"{name}-{passage}" in SENTENCES
]

# A sentence ends at a stop before white space, at a colon before a capital or list item, and at a
# line's end if a blank line, list item or copyright line follows. Lines are wrapped anywhere else.
_END = (
    r"[.!?]+(?=\s|$)|:(?=\s+[\p{Lu}0-9*-])|\n[ \t\r]*\n"
    r"|\n(?=[ \t]*(?:[*\x2D\u2022][ \t]|\(?[0-9a-z]{1,2}[.)][ \t]|(?i:copyright|licensed under|released under|this work is)\b))")

#: Wordings that vary from text to text, and what stands for them.
_VARIED = [
    (r"^neither the names? of .{1,200}? nor the names of .{0,40}?contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"^(?:(?:this|the|our|all) (?:[\p{L}\p{N}.]+ ){1,4}?(?:is|are) |it is )?(?:licensed|released|distributed|available|published)"
     r" under (?:the (?:terms|conditions) of )?(?:an? |the )?", "under "),
    (r"^(under .{2,90}?)(?: the license)?(?: see .*)?$", "$1"),
]


def plain_sentences(text: Column) -> Column:
    """A text's sentences in lower case, with only letters, digits and inner dots, varied wordings made alike."""
    plain = F.transform(F.split(text, _END), lambda s: F.btrim(
        F.regexp_replace(F.lower(s), r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}\p{N}.]+", " "), F.lit(" ")))
    plain = F.transform(plain, lambda s: F.regexp_replace(s, " +", " "))
    for pattern, instead in _VARIED:
        plain = F.transform(plain, lambda s: F.regexp_replace(s, pattern, instead))
    return F.filter(plain, lambda s: s.rlike("[^0-9. ]"))


def sentence_table(spark: SparkSession) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Each known sentence's identifier, and the identifiers that make up each passage."""
    forms = [(name, form) for name, forms in SENTENCES.items() for form in forms]
    split = spark.createDataFrame(forms, "name string, form string").select("name", plain_sentences(F.col("form")).alias("s"))
    known, passages = {}, {}
    for name, sentences in split.collect():
        passages[name] = [f"<{name}.{i}>" for i in range(len(sentences))]
        known |= dict(zip(sentences, passages[name], strict=True))
    return known, passages


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, licence, rule, times): each licence rule that a text's known sentences match.

    Rules are tried in order on the sequence of known sentences; other sentences may lie between
    them. A sentence counts for the first rule that takes it. Texts without known sentences, NULL
    and empty ones included, give no row; repeated rows and NULL keys are scanned like others.
    """
    known, passages = sentence_table(docs.sparkSession)
    names = F.create_map(*map(F.lit, chain.from_iterable(known.items())))
    # Sentences that are not known are NULL and left out.
    left = F.array_join(F.transform(plain_sentences(F.col(text)), lambda s: F.element_at(names, s)), "")
    found = docs.select(key, left.alias("left")).where("left <> ''")
    hits = []
    for number, (licence, rule, parts) in enumerate(RULES):
        pattern = "".join(chain.from_iterable(passages[name] for name in parts))
        rest = F.replace("left", F.lit(pattern), F.lit("/"))
        found = found.withColumn("next", rest).withColumn(
            f"_{number}", F.regexp_count("next", F.lit("/")) - F.regexp_count("left", F.lit("/"))
        ).drop("left").withColumnRenamed("next", "left")
        hits.append(F.struct(F.lit(licence).alias("licence"), F.lit(rule).alias("rule"), F.col(f"_{number}").alias("times")))
    return found.select(key, F.explode(F.filter(F.array(*hits), lambda hit: hit["times"] > 0)).alias("hit")).select(
        key, "hit.licence", "hit.rule", "hit.times")
