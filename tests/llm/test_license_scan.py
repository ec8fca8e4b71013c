"""Licence recognition on the licences' own wording and on odd texts."""

import re

from pyspark.sql import functions as F

from murmur.llm.license_scan import RULES, SENTENCES, TELLING, licence_sentences, licences


def test_every_rule_is_recognised_and_clean_text_is_not(spark):
    def after(ids):
        # A title has no full stop; an empty line ends it.
        return "\n\nAnd after" if ids[0].endswith("-title") else " And after"

    texts = ["A text before.\n" + "\n ".join(SENTENCES[i].replace(" ", "\n", 3) for i in ids) + after(ids) for ids, _ in RULES]
    odd = [None, "", "the license was lost", "Licensed under the Apache License, Version 2.0", "RELEASED under the  MIT license!\n" * 3,
           "no stop before\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", "x" * 100_000 + ". Released under the MIT License."]
    rows = spark.createDataFrame(list(enumerate(texts + odd)), "id int, text string")
    found = {r.id: r.found for r in rows.select("id", licences(licence_sentences(F.col("text"))).alias("found")).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for _, name in RULES]
    assert [found[len(texts) + i] for i in range(len(odd))] == [[], [], [], ["Apache-2.0"], ["MIT"], ["MIT", "CC-BY-NC-4.0"], ["MIT"]]


def test_names_notices_and_reserved_rights(spark):
    bsd = " ".join(SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    endorse = SENTENCES["bsd-endorse"].replace("the copyright holder", "Google Inc.")
    gpl2 = ("GNU Bash is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    expected = {
        f"Copyright 2008, Google Inc. All rights reserved.\n\n{bsd} {endorse}": ["BSD-3-Clause"], gpl2: ["GPL-2.0-or-later"],
        "Some text.\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"], "This project is licensed under the MIT License.": ["MIT"],
        "Available under GPLv3 or later.": ["GPL-3.0-or-later"], "This project is not licensed under the MIT License.": []}
    rows = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.found for r in rows.select("text", licences(licence_sentences(F.col("text"))).alias("found")).collect()} == expected


def test_every_known_sentence_would_be_looked_at():
    telling = re.compile(TELLING)
    assert all(telling.search(SENTENCES[i]) for ids, _ in RULES for i in ids if not re.fullmatch("version[0-9.]+-or-later", i))
    assert {i for ids, _ in RULES for i in ids} <= set(SENTENCES)


def test_marks_titles_wrapped_notices_and_other_grants(spark):
    mpl2 = "This Source Code Form is subject to the terms of the Mozilla Public License,\nv. 2.0."
    expected = {
        "int x;\n// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"], "/* SPDX-License-Identifier: GPL-2.0+ */\n#include <a.h>": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        f"A package of certificates\n{mpl2}": ["MPL-2.0"],
        "   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS": ["Apache-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007": ["LGPL-3.0-only"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n": ["CC0-1.0"],
        # A made-up licence that is open though it reserves what it does not grant.
        "Copyright 2001 A. Author. All rights reserved.\n\nCopying and use of this program are permitted to everyone.": [],
        "Copyright 2001 A. Author. All rights reserved.": ["LicenseRef-All-Rights-Reserved"]}
    rows = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.found for r in rows.select("text", licences(licence_sentences(F.col("text"))).alias("found")).collect()} == expected
