"""Recognising licences by their sentences.

A text is cut into sentences, each is normalised and looked up among the
sentences of known licences, and the identifiers found, in the order of the
text, are matched against the rules: a licence is reported where the sentences
of one of its rules follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.storage import table

# Sentences of public licences and licence notices, with their identifiers.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache2-name": "Licensed under the Apache License, Version 2.0.",
    "apache2-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache2-use": "you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "ccbync4-name": "Licensed under CC BY-NC 4.0.",
    "ccby4-name": "Licensed under CC BY 4.0.",
    "ccbysa4-name": "Licensed under CC BY-SA 4.0.",
    "ccby4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mit0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "free-software": "This program is free software;",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-only-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "lgpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation;",
    "version2-or-later": "either version 2 of the License, or (at your option) any later version.",
    "version2.1-or-later": "either version 2.1 of the License, or (at your option) any later version.",
    "version3-or-later": "either version 3 of the License, or (at your option) any later version.",
    "lgpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "apache2-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gfdl1.3-title": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "mpl1.1-title": "MOZILLA PUBLIC LICENSE Version 1.1",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "cc0-title": "CC0 1.0 Universal",
    "rights-reserved": "All rights reserved.",
}
# Sentences that hold a name, as patterns of their normalised form in which any name may stand.
NAMED = {
    "bsd-endorse": "neither the names? of .+ nor the names of .*contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "free-software": "[a-z0-9 ]+ is free software",
    "gpl-free": "[a-z0-9 ]+ is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-free": "[a-z0-9 ]+ is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-free": "[a-z0-9 ]+ is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc0-waiver": "to the extent possible under law .+ waived all copyright and related or neighboring rights to .+",
    "rights-reserved": "(copyright|c) .*all rights reserved",
    "other-grant": ".*(permission .*(is|are) .*granted|hereby grants?|(is|are) permitted|(licensed|released|distributed|available) under|"
                   "(terms|conditions) of (this|the) .*licen[sc]e|public licen[sc]e).*",
}
# Rights granted in words that belong to no known licence.
OTHER_GRANT = "other-grant"
# Rules, the more specific first: the sentences that must follow each other, and the licence they mean.
RULES = [
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-name",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("apache2-header", "apache2-use"), "Apache-2.0"),
    (("apache2-name",), "Apache-2.0"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl-free",), "GPL-3.0-or-later"),
    (("gpl3-name",), "GPL-3.0-only"),
    (("ccbync4-name",), "CC-BY-NC-4.0"),
    (("ccbysa4-name",), "CC-BY-SA-4.0"),
    (("ccby4-name",), "CC-BY-4.0"),
    (("ccby4-work",), "CC-BY-4.0"),
    (("mit0-grant",), "MIT-0"),
    (("isc-grant",), "ISC"),
    (("isc-grant-old",), "ISC"),
    (("0bsd-grant",), "0BSD"),
    (("free-software", "gpl-terms", "version2-or-later"), "GPL-2.0-or-later"),
    (("free-software", "gpl-terms", "version3-or-later"), "GPL-3.0-or-later"),
    (("free-software", "gpl2-only-terms"), "GPL-2.0-only"),
    (("free-software", "lgpl2-terms", "version2-or-later"), "LGPL-2.0-or-later"),
    (("free-software", "lgpl-terms", "version2.1-or-later"), "LGPL-2.1-or-later"),
    (("free-software", "lgpl-terms", "version3-or-later"), "LGPL-3.0-or-later"),
    (("lgpl-free",), "LGPL-3.0-or-later"),
    (("agpl-free",), "AGPL-3.0-or-later"),
    (("mpl2-header",), "MPL-2.0"),
    (("unlicense-free",), "Unlicense"),
    (("cc0-waiver",), "CC0-1.0"),
    (("boost-grant",), "BSL-1.0"),
    (("zlib-grant",), "Zlib"),
    (("apache2-title",), "Apache-2.0"),
    (("lgpl3-title",), "LGPL-3.0-only"),
    (("gfdl1.3-title",), "GFDL-1.3-only"),
    (("mpl1.1-title",), "MPL-1.1"),
    (("mpl2-title",), "MPL-2.0"),
    (("cc0-title",), "CC0-1.0"),
]
# What licences are called in a notice such as "Distributed under the ...".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License Version 1.1", "MPL 1.1"],
    "MIT-0": ["MIT-0"],
    "0BSD": ["0BSD"],
    "Zlib": ["zlib License", "Zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", "23"), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                                 ("AGPL", "GNU Affero General Public License", "3")):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _called = [f"{name}{between}{v}" for name in (_long, _short, f"GNU {_short}") for between in (" version ", " v", "v", " ") for v in {_v, _full}]
        NAMES[f"{_short}-{_full}-only"] = [*_called, f"{_short}-{_full}-only"]
        NAMES[f"{_short}-{_full}-or-later"] = [f"{name} or {later}" for name in _called for later in ("later", "any later version", "(at your option) any later version")]
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v, _place in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_v}"] = [f"{name} {_v}{end}" for name in (f"CC {_short}", f"Creative Commons {_long}") for end in ("", " License", f" {_place}", f" {_place} License")]
SENTENCES |= {f"notice-{licence}": f"Distributed under the {names[0]}." for licence, names in NAMES.items()}
RULES += [((f"notice-{licence}",), licence) for licence in NAMES]
NOTICE = ("^(?:(?:this|the) (?:[a-z0-9]+ ){1,4}(?:is|are) )?(?:licensed|released|distributed|published|available|made available) "
          "under (?:the terms of )?(?:the |an? )?(.+)$")
# The mark of a source file; what follows is the licence's own identifier.
MARK = "^spdx license identifier (.+)$"
# A sentence below headings without a full stop is looked for in so many last lines.
LINES_OF_SENTENCE = 12
# Reported where a text reserves all rights and nothing in it grants any.
RESERVED = "LicenseRef-All-Rights-Reserved"
# Every licence has a sentence with one of these, so a text without them needs no cutting.
TELLING = ("(?i)licen[sc]e|copyright|redistribut|permission|rights\\s+reserved|public\\s+domain|"
           "(?:released|distributed|published|available)\\s+under|free\\s+software|hereby\\s+grant|permitted|CC0")


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _normalised(sentence: Column) -> Column:
    later = F.regexp_replace(F.lower(sentence), r"(?<=gpl-\d\.\d)\+", "-or-later")
    return F.trim(F.regexp_replace(later, "[^a-z0-9]+", " "))


def _lookup(known: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), key)


def _known(sentence: Column) -> Column:
    """The identifier of a normalised sentence, by its wording, the licence it names, or its wording around a name."""
    # The first of two sentences that are alike but for punctuation gives the identifier.
    wordings = {normalised(s): name for name, s in reversed(SENTENCES.items())}
    called = {normalised(name): f"notice-{licence}" for licence, names in NAMES.items() for name in (licence, *names)}
    named = [F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in NAMED.items()]
    return F.coalesce(_lookup(wordings, sentence), _lookup(called, F.regexp_extract(sentence, NOTICE, 1)),
                      _lookup(called, F.regexp_extract(sentence, MARK, 1)), *named)


def _identifier(sentence: Column) -> Column:
    """The known sentence that ``sentence`` is, or that its last lines are when those before lack a full stop."""
    ends = F.array_distinct(F.array(sentence, *[F.substring_index(sentence, "\n", -n) for n in range(LINES_OF_SENTENCE, 0, -1)]))
    found = F.filter(F.transform(ends, lambda end: _known(_normalised(end))), F.isnotnull)
    # A grant in other words counts only where no known sentence is found.
    return F.when(sentence.rlike(TELLING), F.coalesce(F.get(F.array_remove(found, OTHER_GRANT), F.lit(0)), F.get(found, F.lit(0))))


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences in ``text``, in order; empty for a null text."""
    # The full stops of "v. 2.0" and of "Neither the name of Example Inc. nor" end no sentence.
    sentences = F.split(text, r"(?<=[.!?;])(?<!\bv\.)\s++(?!nor\b)|(?<=(?:conditions|met|following|restrictions):)\s+|(?<=License at)\s+|\n\s*\n"
                        r"|\n(?=[^\n]{0,20}SPDX-License-Identifier:)|(?<=SPDX-License-Identifier:[^\n]{1,80})\n")
    found = F.filter(F.transform(sentences, _identifier), F.isnotnull)
    return F.when(text.rlike(TELLING), found).otherwise(F.array().cast("array<string>"))


def licences(sentences: Column) -> Column:
    """The licences that a text's sentence identifiers mean, each once, in the order of the rules.

    The sentences of a rule are used up by it, so that a shorter rule does not
    match them again.  ``RESERVED`` stands alone, for a text that reserves all
    rights and grants none.
    """
    start = F.struct(F.concat(F.lit(" "), F.array_join(F.array_remove(sentences, OTHER_GRANT), "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(" " + "  ".join(ids) + " ").alias("ids"), F.lit(name).alias("name")) for ids, name in RULES])

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["left"], rule["ids"]), F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
            F.array_union(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state)

    def finish(state: Column) -> Column:
        reserved = (F.size(state["found"]) == 0) & F.array_contains(sentences, "rights-reserved") & ~F.array_contains(sentences, OTHER_GRANT)
        return F.when(reserved, F.array(F.lit(RESERVED))).otherwise(state["found"])

    return F.when(F.size(sentences) > 0, F.aggregate(rules, start, apply, finish)).otherwise(start["found"])


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences and licences of every stored document; empty lists where it has none."""
    found = table(spark, tables_dir, "documents").select("doc_id", licence_sentences(F.col("text")).alias("sentences"))
    return found.select("doc_id", "sentences", licences(F.col("sentences")).alias("licences"))
