"""Recognise licences by their sentences.

A text is cut into sentences.  Those that hold a known licence sentence get
its name, and the names in text order are matched against rules: a licence is
present if the sentences of its rule occur one after the other, with nothing
but other text between.  Wording around a known sentence and line breaks in it
don't matter.  An SPDX-License-Identifier line counts as a sentence for each
licence that it names.  All steps are built-in functions on single rows, so
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Any sentence of a licence holds one of these.
HINTS = "licen[sc]|copyright|permission|redistribut|warrant|public[^\\p{L}]+domain"
#: Where a sentence ends.  "As published by the Free Software Foundation;
#: version 2" is one sentence.
SENTENCE_END = r"(?!;\s+\W*version\s+\d)[.;:!?]+\s+"
_SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
#: Names of licences, joined by AND and OR; WITH names an exception to one.
SPDX_LINE = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*+)"
_SPDX_MARK = "spdx-license-identifier="
#: Known sentences: their name and the words that tell them, in lower case.
SENTENCES = {
    "apache-2": "licensed under the apache license version 2 0",
    "apache-2-copy": "you may not use this file except in compliance with the license",
    "mit-name": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl-2": "licensed under the gnu general public license version 2",
    "lgpl-3": "licensed under the gnu lesser general public license version 3",
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "gpl-terms": "it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-terms": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "library-terms": "under the terms of the gnu library general public license as published by the free software foundation",
    "agpl-terms": "under the terms of the gnu affero general public license as published by the free software foundation",
    "gpl-3-later": "version 3 of the license or at your option any later version",
    "gpl-2-later": "version 2 of the license or at your option any later version",
    "lgpl-2-1-later": "version 2 1 of the license or at your option any later version",
    "version-3": "as published by the free software foundation version 3",
    "version-2-1": "as published by the free software foundation version 2 1",
    "version-2": "as published by the free software foundation version 2",
    "gpl-3-published": "gnu general public license version 3 as published by the free software foundation",
    "gpl-2-published": "gnu general public license version 2 as published by the free software foundation",
    "version-2-of-gpl": "version 2 of the gnu general public license as published by the free software foundation",
    "lgpl-3-published": "gnu lesser general public license version 3 as published by the free software foundation",
    "lgpl-2-1-published": "gnu lesser general public license version 2 1 as published by the free software foundation",
    "agpl-3-published": "gnu affero general public license version 3 as published by the free software foundation",
    "lgpl-2-1": "licensed under the gnu lesser general public license version 2 1",
    "mpl-2": "subject to the terms of the mozilla public license",
    "mit-title": "the mit license mit",
    "mit-terms": "licensed under the terms of the mit license",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "boost-1": "distributed under the boost software license version 1 0",
    "epl-2": "under the terms of the eclipse public license 2 0",
    "epl-2-version": "under the terms of the eclipse public license v 2 0",
    "artistic-2": "under the terms of the artistic license 2 0",
    "artistic-2-version": "under the artistic license version 2 0",
    "cc-attribution": "creative commons attribution 4 0 international",
    "cc-attribution-sa": "creative commons attribution sharealike 4 0 international",
    "cc-attribution-nd": "creative commons attribution noderivatives 4 0 international",
    "cc-attribution-nc": "creative commons attribution noncommercial 4 0 international",
    "cc-attribution-nc-sa": "creative commons attribution noncommercial sharealike 4 0 international",
    "cc-attribution-nc-nd": "creative commons attribution noncommercial noderivatives 4 0 international",
    "cc-zero": "cc0 1 0 universal",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc0": "dedicated to the public domain under cc0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Licences (SPDX names) and their sentences in order.  Where several rules
#: match at one place, the first counts.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-under",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-terms",)),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-1",)),
    ("EPL-2.0", ("epl-2",)),
    ("EPL-2.0", ("epl-2-version",)),
    ("Artistic-2.0", ("artistic-2",)),
    ("Artistic-2.0", ("artistic-2-version",)),
    ("CC-BY-4.0", ("cc-attribution",)),
    ("CC-BY-SA-4.0", ("cc-attribution-sa",)),
    ("CC-BY-ND-4.0", ("cc-attribution-nd",)),
    ("CC-BY-NC-4.0", ("cc-attribution-nc",)),
    ("CC-BY-NC-SA-4.0", ("cc-attribution-nc-sa",)),
    ("CC-BY-NC-ND-4.0", ("cc-attribution-nc-nd",)),
    ("CC0-1.0", ("cc-zero",)),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl-3-later")),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl-2-later")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "gpl-3-later")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "lgpl-2-1-later")),
    ("LGPL-2.0-or-later", ("lgpl-terms", "gpl-2-later")),
    ("LGPL-2.0-or-later", ("library-terms", "gpl-2-later")),
    ("AGPL-3.0-or-later", ("agpl-terms", "gpl-3-later")),
    ("GPL-3.0", ("gpl-terms", "version-3")),
    ("GPL-2.0", ("gpl-terms", "version-2")),
    ("LGPL-3.0", ("lgpl-terms", "version-3")),
    ("LGPL-2.1", ("lgpl-terms", "version-2-1")),
    ("LGPL-2.0", ("library-terms", "version-2")),
    ("AGPL-3.0", ("agpl-terms", "version-3")),
    ("GPL-3.0", ("gpl-3-published",)),
    ("GPL-2.0", ("gpl-2-published",)),
    ("GPL-2.0", ("version-2-of-gpl",)),
    ("LGPL-3.0", ("lgpl-3-published",)),
    ("LGPL-2.1", ("lgpl-2-1-published",)),
    ("AGPL-3.0", ("agpl-3-published",)),
    ("LGPL-2.1", ("lgpl-2-1",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0", ("gpl-2",)),
    ("LGPL-3.0", ("lgpl-3",)),
    ("AGPL-3.0", ("agpl-3",)),
    ("MPL-2.0", ("mpl-2",)),
    ("Apache-2.0", ("apache-2", "apache-2-copy")),
    ("Apache-2.0", ("apache-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
)


def sentence_names(text: Column) -> Column:
    """Names of the known licence sentences in a text, in order."""
    known = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {words} ").alias("words")) for name, words in SENTENCES.items()))
    marked = F.regexp_replace(text, SPDX_LINE, f". {_SPDX_MARK}$1. ")
    sentences = F.filter(F.split(marked, SENTENCE_END), lambda sentence: sentence.rlike(f"(?i){HINTS}"))
    plain = F.transform(
        sentences, lambda s: F.struct(s.alias("raw"), F.concat(F.lit(" "), F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "), F.lit(" ")).alias("words"))
    )

    def names(sentence: Column) -> Column:
        listed = F.regexp_replace(sentence["raw"], rf"^{_SPDX_MARK}|\s+WITH\s+\S+|\s+(?:AND|OR)\s+|[()]", " ")
        spdx = F.transform(F.array_remove(F.split(listed, r"\s+"), ""), lambda name: F.concat(F.lit("spdx:"), name))
        found = F.filter(known, lambda k: F.contains(sentence["words"], k["words"]))["name"]
        return F.when(sentence["raw"].startswith(_SPDX_MARK), spdx).otherwise(found)

    return F.flatten(F.transform(plain, names))


def licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with licence sentences: ``doc_id``, the ``licences`` that they
    amount to, in text order and once each, and the ``sentences`` found
    (``spdx:`` and the name for identifier lines).  Licences have their SPDX
    names, but without "-only".

    ``licences`` is empty if the known sentences match no rule.  Documents
    without a known sentence, null and empty texts among them, give no row;
    rows repeating an id give a row each.
    """
    orders = {" ".join(names): licence for licence, names in RULES}
    spdx = {name: name for name in orders.values()}
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        spdx |= {f"{name}-only": name, f"{name}+": f"{name}-or-later"}
    names = orders | {f"spdx:{written}".lower(): name for written, name in spdx.items()}
    named_by = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    found = named.filter(F.col("body").rlike(f"(?i){HINTS}")).select("doc_id", sentence_names(F.col("body")).alias("sentences"))
    matched = F.regexp_extract_all(F.array_join("sentences", " "), F.lit(f"(?<!\\S)({'|'.join(orders)}|spdx:\\S+)(?!\\S)"), F.lit(1))
    named = F.transform(matched, lambda order: F.coalesce(F.try_element_at(named_by, F.lower(order)), F.replace(order, F.lit("spdx:"), F.lit(""))))
    return found.filter(F.size("sentences") > 0).select("doc_id", F.array_distinct(named).alias("licences"), "sentences")
