"""Licences in text, recognised by their sentences.

Each sentence is normalised (lower case, words and digits only) and looked up
among known licence sentences. A document's known sentences, in order, are then
matched against the rules: each names a licence and the sentences that state
it. Longer rules come first, and a rule that lies inside a longer match of the
same place is not reported again.

Everything is made of Spark's own functions. NULL and empty texts have no
licence, and an empty table gives no rows. Every row is judged by its own text,
also if it repeats another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import read_corpus_table

# Known licence sentences by identifier, as their licences print them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the \"Software\"), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons"
        " to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-keep": (
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-foundation": (
        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");'
    ),
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission."
    ),
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright.",
}

# Licences and the sentences that state them, in order; longer rules first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("Apache-2.0", ("apache-foundation", "apache-comply")),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-header",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
)

# The notices of the GNU licences differ in name, version and the word for the work.
_GNU = (
    ("GPL-2.0", "General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Licences that a single sentence states: identifier, licence and sentence.
NOTICES = [
    (
        "mpl-header",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("cc-by-sa", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "cc-by-sa-long",
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("unlicense", "Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _name, _title, _version in _GNU:
    _id = _name.lower()
    _notice = f"This work is licensed under the GNU {_title} Public License, version {_version}."
    NOTICES.append((f"{_id}-notice", f"{_name}-only", _notice))
    for _work in ("program", "library"):
        _header = (
            f"This {_work} is free software; you can redistribute it and/or modify it under the terms of"
            f" the GNU {_title} Public License as published by the Free Software Foundation; either"
            f" version {_version} of the License, or (at your option) any later version."
        )
        NOTICES.append((f"{_id}-{_work}", f"{_name}-or-later", _header))

# A header whose two sentences stand together, since a semicolon between them is no end.
for _name in ("apache-header", "apache-foundation"):
    NOTICES.append((f"{_name}-whole", "Apache-2.0", f"{SENTENCES[_name]} {SENTENCES['apache-comply']}"))

# How the full texts of licences open.
TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
NOTICES += [(f"{name.lower()}-title", name, title) for name, title in TITLES]

# What projects call the licence that they are "licensed under".
NAMES = (
    ("MIT", "the MIT License"),
    ("MIT", "the MIT Licence"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("GPL-2.0-only", "the GNU General Public License v2.0"),
    ("GPL-3.0-only", "the GNU General Public License v3.0"),
    ("CC0-1.0", "CC0 1.0"),
)
for _k, (_name, _called) in enumerate(NAMES):
    NOTICES.append((f"{_name.lower()}-named-{_k}", _name, f"Licensed under {_called}."))

# Lines that name a licence by its registered identifier.
for _name in sorted({name for name, _ in RULES} | {name for _, name, _ in NOTICES}):
    NOTICES.append((f"{_name.lower()}-tag", _name, f"SPDX-License-Identifier: {_name}"))
SENTENCES |= {name: text for name, _, text in NOTICES}

# What is licensed makes no difference: "this project is licensed under" and the like.
SUBJECT = r"\bth(?:is|e)\s+[a-z]+\s+is\s+(?:licensed|released|distributed)\s+under\b"
NO_SUBJECT = "licensed under"

# The BSD sentence that names the holder, whose name may hold stops, and its usual form.
HOLDER = r"(?s)neither\W+the\W+names?\W+of\W.{1,200}?\Wnor\W+the\W+names\W+of\W+(?:its|their)\W+contributors\W+may"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors may"

# Marks that survive normalisation: the end of a sentence, and of a line.
SENTENCE_END, LINE_END = "\x01", "\x02"

# Ends of sentences: stops, but not that of "v. 2.0"; colons before a list; empty lines; and
# the dash before "see the LICENSE file".
ENDS = r"(?<!\bv)[.!?]+(?=\s|$)|:+(?=\s*\n|\s*$|\s+\(?[0-9a-z][.)]\s)|\n\s*\n|\s[-\u2013\u2014]+\s+(?=see\s)"


def _plain(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", re.sub(SUBJECT, NO_SUBJECT, sentence.lower())))


def _known(pieces: Column) -> Column:
    """Identifiers of the known sentences among the pieces, in order."""
    by_text = {}
    for name, text in SENTENCES.items():
        by_text.setdefault(_plain(text), name)
    known = F.filter(F.transform(pieces, lambda s: F.trim(s)), lambda s: s.isin(*by_text))
    names = F.create_map(*(F.lit(x) for pair in by_text.items() for x in pair))
    return F.transform(known, lambda s: names[s])


def _licences(ids: Column) -> Column:
    """Licences whose rules match; a matched run of identifiers is used up."""
    rest = F.array_join(F.transform(ids, lambda s: F.concat(F.lit("|"), s, F.lit("|"))), "")
    found = []
    for name, sentences in RULES:
        run = F.lit("".join(f"|{s}|" for s in sentences))
        found.append(F.when(F.contains(rest, run), F.lit(name)))
        rest = F.replace(rest, run, F.lit("||"))
    stated = F.create_map(*(F.lit(x) for name, licence, _ in NOTICES for x in (name, licence)))
    noticed = F.filter(ids, lambda s: s.isin(*(name for name, _, _ in NOTICES)))
    noticed = F.transform(noticed, lambda s: stated[s])
    return F.array_union(F.array_compact(F.array(*found)), noticed)


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` (known sentences in order) and ``licences`` (sorted names).

    Sentences may run over line breaks, and a line may hold a sentence without
    a stop before it, so the text is cut both ways.
    """
    lower = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    lower = F.regexp_replace(lower, HOLDER, ANY_HOLDER)
    lower = F.regexp_replace(lower, SUBJECT, NO_SUBJECT)
    marked = F.regexp_replace(lower, ENDS, SENTENCE_END)
    marked = F.regexp_replace(marked, r"\n", LINE_END)
    plain = F.regexp_replace(marked, f"[^a-z0-9{SENTENCE_END}{LINE_END}]+", " ")
    texts = docs.select("doc_id", plain.alias("plain"))
    by_line = F.split("plain", f"[{SENTENCE_END}{LINE_END}]")
    unwrapped = F.regexp_replace("plain", f" ?{LINE_END} ?", " ")
    by_sentence = F.split(unwrapped, SENTENCE_END)
    cut = texts.select("doc_id", _known(by_line).alias("lines"), _known(by_sentence).alias("sentences"))
    ids = F.when(F.size("sentences") >= F.size("lines"), F.col("sentences")).otherwise(F.col("lines"))
    both = F.array_union(_licences(F.col("sentences")), _licences(F.col("lines")))
    return cut.select("doc_id", ids.alias("sentence_ids"), F.array_sort(both).alias("licences"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and the known sentences it holds."""
    found = find_licences(read_corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.size("sentence_ids").cast("long").alias("n_sentences"),
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        F.array_join("licences", ",").alias("licences"),
    )
