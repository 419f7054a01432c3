"""Licences of documents, recognised sentence by sentence with built-in functions only.

Text is cut into sentences, each is normalised and looked up among known licence sentences,
and the sequence of their identifiers is matched against ordered rules.  Short notices such
as "Released under the MIT License." are one sentence; full licence texts take several.  A
labelled line, such as "SPDX-License-Identifier: MIT OR Apache-2.0", names its licences itself.

Odd input: a null or empty text has no licence.  Repeated rows are judged one by one, null
identifiers and further columns pass through, and an empty table gives no rows.  Columns
named like the results, ``licenses`` and ``license_sentences``, are replaced.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Words of a normalised sentence that are compared with names standing alone.
KEY_WORDS = 8

#: What stands before the name of a licence in a notice.
LEAD_IN = (r"^(?:this (?:work|software|file|project|program|document|text) is )?(?:dual )?"
           r"(?:licensed|released|distributed|available|published|provided) (?:to you )?under "
           r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")

#: Names of licences as notices write them, normalised, and their SPDX identifiers.
NAMES = {
    "apache license version 2.0": "Apache-2.0",
    "apache license version 2.0 the license": "Apache-2.0",
    "apache license 2.0": "Apache-2.0",
    "apache 2.0 license": "Apache-2.0",
    "mit license": "MIT",
    "mit": "MIT",
    "isc license": "ISC",
    "bsd 2 clause license": "BSD-2-Clause",
    "bsd 3 clause license": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0",
    "gnu general public license v2.0": "GPL-2.0",
    "gnu general public license v3.0": "GPL-3.0",
    "gnu lesser general public license version 2.1": "LGPL-2.1",
    "gnu lesser general public license version 3": "LGPL-3.0",
    "gnu affero general public license version 3": "AGPL-3.0",
    "mozilla public license version 2.0": "MPL-2.0",
    "mozilla public license 2.0": "MPL-2.0",
    "eclipse public license 2.0": "EPL-2.0",
    "cc0 1.0": "CC0-1.0",
    "cc by 4.0": "CC-BY-4.0",
    "cc by sa 4.0": "CC-BY-SA-4.0",
    "cc by nc 4.0": "CC-BY-NC-4.0",
    "cc by nd 4.0": "CC-BY-ND-4.0",
    "cc by nc sa 4.0": "CC-BY-NC-SA-4.0",
    "cc by nc nd 4.0": "CC-BY-NC-ND-4.0",
    "creative commons attribution 4.0 international license": "CC-BY-4.0",
    "creative commons attribution sharealike 4.0 international license": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4.0 international license": "CC-BY-NC-4.0",
    "creative commons attribution noderivatives 4.0 international license": "CC-BY-ND-4.0",
    "creative commons attribution noncommercial sharealike 4.0 international license": "CC-BY-NC-SA-4.0",
    "creative commons attribution noncommercial noderivatives 4.0 international license": "CC-BY-NC-ND-4.0",
    "boost software license version 1.0": "BSL-1.0",
    # Titles of full texts, with the beginning of their date.
    "apache license version 2.0 january 2004 http www": "Apache-2.0",
    "gnu general public license version 2 june 1991": "GPL-2.0",
    "gnu general public license version 3 29 june": "GPL-3.0",
    "gnu lesser general public license version 2.1 february": "LGPL-2.1",
    "gnu lesser general public license version 3 29": "LGPL-3.0",
    "gnu affero general public license version 3 19": "AGPL-3.0",
    "boost software license version 1.0 august 17th 2003": "BSL-1.0",
    "mozilla public license version 2.0 1": "MPL-2.0",
}

#: Names that are words of other meaning too: a sentence of nothing else states no licence.
AMBIGUOUS = ["mit"]

#: Licences that only labelled lines state, by their SPDX identifiers.
LABELLED_ONLY = ["0BSD", "Artistic-2.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CDDL-1.0", "EPL-1.0", "EUPL-1.2", "MPL-1.1",
                 "MS-PL", "OFL-1.1", "PostgreSQL", "Python-2.0", "WTFPL"]

#: Beginnings of the sentences of full licence texts, and names for them.
SENTENCES = {
    "permission is hereby granted free of charge to": "grant-free",
    "the above copyright notice and this permission notice": "keep-notice",
    "permission to use copy modify and or distribute": "grant-isc",
    "redistribution and use in source and binary forms": "grant-bsd",
    "redistributions of source code must retain the above": "keep-source",
    "redistributions in binary form must reproduce the above": "keep-binary",
    "neither the name of": "no-endorsement",
    "you may not use this file except in": "apache-compliance",
    "http www apache org licenses license 2.0": "apache-address",
    "https www apache org licenses license 2.0": "apache-address",
    "you may obtain a copy of the license at http www apache org licenses license 2.0": "apache-address",
    "you may obtain a copy of the license at https www apache org licenses license 2.0": "apache-address",
    "this program is free software": "free-software",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mozilla-notice",
    "the copyright notices in the software and this entire statement": "keep-statement",
    "this is free and unencumbered software released into the public domain": "unencumbered",
    "permission is granted to anyone to use this software": "grant-anyone",
    "the origin of this software must not be misrepresented": "keep-origin",
}

#: The part of a sentence that grants rights under a GNU licence; its version may follow in the
#: same sentence, stand before the name, or begin the next sentence.
GNU_GRANT = (r"under the terms of (?:the |version [0-9.]+ of the )?gnu (lesser |library |affero )?"
             r"general public license\b")
GNU_KINDS = {"": "grant-gpl", "lesser ": "grant-lgpl", "library ": "grant-lgpl", "affero ": "grant-agpl"}
GNU_VERSION = r"\bversion ([0-9]+(?:\.[1-9])?)"

#: Licences of full texts: sentences in order, others may stand between, and one that must
#: not follow.
RULES = {
    "MIT": (["grant-free", "keep-notice"], None),
    "ISC": (["grant-isc"], None),
    "BSD-3-Clause": (["grant-bsd", "keep-source", "keep-binary", "no-endorsement"], None),
    "BSD-2-Clause": (["grant-bsd", "keep-source", "keep-binary"], "no-endorsement"),
    "Apache-2.0": (["apache-compliance", "apache-address"], None),
    "GPL-2.0": (["grant-gpl,version-2"], None),
    "GPL-3.0": (["grant-gpl,version-3"], None),
    "LGPL-2.0": (["grant-lgpl,version-2"], None),
    "LGPL-2.1": (["grant-lgpl,version-2[.]1"], None),
    "LGPL-3.0": (["grant-lgpl,version-3"], None),
    "AGPL-3.0": (["grant-agpl,version-3"], None),
    "MPL-2.0": (["mozilla-notice"], None),
    "BSL-1.0": (["grant-free", "keep-statement"], None),
    "Unlicense": (["unencumbered"], None),
    "Zlib": (["grant-anyone", "keep-origin"], None),
}

#: Every licence that can be found.
LICENSES = sorted({*NAMES.values(), *RULES, *LABELLED_ONLY})

#: Every known sentence holds one of these, so other texts need no closer look.
_CLUE = r"(?i)licen[sc]e|permission|redistribut|free software|copyright|unencumbered|under (the )?(terms|mit|cc)"
#: A label with the licence's name on the same line.
_LABEL = r"(?:SPDX-License-Identifier|^[^\p{L}\n]{0,9}Licen[sc]e):"
_BREAK = (r"(?<=[.!?;:])(?<!\bv\.)(?<!" + _LABEL + r")\s+|\n(?<=" + _LABEL + r"[^\n]{0,200}\n)|"
          r"\s(?=SPDX-License-Identifier:)|\n(?=[^\p{L}\n]{0,9}Licen[sc]e:)|"
          r"\n\s*\n|\n(?=[^\p{L}\n]*(?:this|licensed|released|distributed|available|"
          r"published|provided|permission|redistribution|redistributions|neither|the above|you)\b)")


def _beginning(names: dict[str, str], lead_in: str = "^") -> str:
    """Pattern of sentences that begin with one of the names, the longest that fits."""
    longest_first = sorted(names, key=len, reverse=True)
    return lead_in + "(" + "|".join(n.replace(".", "[.]") for n in longest_first) + ")(?= |$)"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    Notices and labelled lines give the identifiers of their licences, sentences of full texts
    their own name, and grants of GNU licences their kind and version.
    """
    alone = {name: licence for name, licence in NAMES.items() if name not in AMBIGUOUS}
    labels = NAMES | {licence.lower().replace("-", " "): licence for licence in LICENSES}
    known, standing, labelled, gnu = (
        F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
        for names in (NAMES | SENTENCES, alone | SENTENCES, labels, GNU_KINDS))

    def normalise(sentence: Column) -> Column:
        plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")
        return F.trim(F.regexp_replace(plain, " +", " "))

    def identify(plain: Column) -> Column:
        name = F.coalesce(
            F.try_element_at(known, F.regexp_extract(plain, _beginning(NAMES, LEAD_IN), 1)),
            F.try_element_at(standing, F.substring_index(plain, " ", KEY_WORDS)),
            F.try_element_at(known, F.regexp_extract(plain, _beginning(SENTENCES), 1)))
        grant = F.when(plain.rlike(GNU_GRANT), F.try_element_at(gnu, F.regexp_extract(plain, GNU_GRANT, 1)))
        version = F.when(plain.rlike(f"{GNU_GRANT}|^either version") & plain.rlike(GNU_VERSION),
                         F.concat(F.lit("version-"), F.regexp_extract(plain, GNU_VERSION, 1)))
        parts = F.split(F.regexp_extract(plain, "^(?:spdx license identifier|licen[sc]e) (.*)", 1),
                        " (?:or|and|with) | only(?= |$)")
        stated = F.array_compact(F.transform(parts, lambda part: F.try_element_at(labelled, part)))
        return (F.when(plain.rlike("^(?:spdx license identifier|licen[sc]e) "), stated)
                .when(name.isNotNull(), F.array(name)).otherwise(F.array_compact(F.array(grant, version))))

    sentences = F.transform(F.split(text, "(?im)" + _BREAK), normalise)
    found = F.flatten(F.transform(sentences, identify))
    return F.when(text.rlike(_CLUE), found).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """Licences that a sequence of sentence identifiers states, each once and sorted."""
    names = F.filter(ids, lambda name: name.isin(LICENSES))
    sequence = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    full = [F.when(sequence.rlike("," + ",(.*,)?".join(order) + ","
                                  + (f"(?!.*{never},)" if never else "")), F.lit(licence))
            for licence, (order, never) in RULES.items()]
    return F.array_sort(F.array_distinct(F.concat(names, F.array_compact(F.array(*full)))))


def recognise_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``; both are empty without a licence."""
    ids = F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>"))
    return (docs.withColumn("license_sentences", ids)
            .withColumn("licenses", match_rules(F.col("license_sentences"))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document of a data folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return recognise_licenses(docs).drop("text")
