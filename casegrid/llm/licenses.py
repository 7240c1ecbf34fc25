"""Licence scans: known sentences become identifiers, their order a licence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.simhash import bound

# What GNU notices say after "is free software", and the heads of the full texts.
GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
             "Foundation")
GNU = [("GPL", "General Public License", "2", "June 1991"),
       ("GPL", "General Public License", "3", "29 June 2007"),
       ("LGPL", "Library General Public License", "2", "June 1991"),
       ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
       ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
       ("AGPL", "Affero General Public License", "3", "19 November 2007")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution"]
BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement")
BSD_NAMES = [
    "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission",
    "The name of * may not be used to endorse or promote products derived from this software without specific prior "
    "written permission"]


def gnu_rules(name: str, title: str, version: str, date: str) -> list[tuple[str, list[str]]]:
    """Rules for notices with and without later versions, and for the full text."""
    name += f"-{version}" if "." in version else f"-{version}.0"
    terms, head = GNU_TERMS.format(title), f"GNU {title} Version {version}, {date}"
    later = f"{terms}, either version {version} of the License, or (at your option) any later version"
    only = [f"{terms}, version {version} of the License", f"{terms}, version {version}",
            GNU_TERMS.format(f"{title} version {version}"), GNU_TERMS.format(f"{title}, version {version},")]
    # The full text ends with a notice to copy, which is not one of its own.
    return [(f"{name}-or-later", [later]), *[(f"{name}-only", [s]) for s in only], (name, [head]), (name, [head, later])]


# The sentences of each licence rule, in their order. A rule is met where its
# sentences follow one another, with nothing but unknown sentences between, and
# no longer rule that contains it is met there. A * stands for any few words.
RULES = [
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\")",
                    "you may not use this file except in compliance with the License",
                    "You may obtain a copy of the License at"]),
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions:",
             "The above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the Software"]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    *[rule for licence in GNU for rule in gnu_rules(*licence)],
    ("BSD-2-Clause", BSD_CONDITIONS),
    *[("BSD-3-Clause", [*BSD_CONDITIONS, names]) for names in BSD_NAMES],
    *[("BSD-4-Clause", [*BSD_CONDITIONS, BSD_ADVERTISING, names]) for names in BSD_NAMES],
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("0BSD", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
              "hereby granted"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("MPL-1.1", ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("Zlib", ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
              "and to alter it and redistribute it freely, subject to the following restrictions"]),
    ("BSL-1.0", ["Distributed under the Boost Software License, Version 1.0"]),
    ("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003"]),
    *[(f"CC-{short}-4.0", [sentence]) for short, long in CREATIVE_COMMONS.items() for sentence in (
        f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License",
        f"This work is licensed under the Creative Commons {long} 4.0 International License")],
    ("CC0-1.0", ["Licensed under CC0 1.0"]),
    ("all-rights-reserved", ["All rights reserved"]),
    ("MIT", ["This project is licensed under the MIT License"]),
    ("MIT", ["The MIT License (MIT)"]),
    ("Apache-2.0", ["This project is licensed under the Apache License, Version 2.0"]),
]
# Tags that name one licence by its identifier.
RULES += [(name, [f"SPDX-License-Identifier: {name}"]) for name in dict.fromkeys(n for n, _ in RULES)
          if name != "all-rights-reserved"]
# Marks that open a line, like those of comments and lists. A notice continues
# behind them.
LINE_MARKS = "(?:^|\\n)[^\\p{L}\\p{N}\\n\\f]*(?:(?:rem|dnl|[a-z0-9]{1,3}\\))(?=\\s)[^\\p{L}\\p{N}\\n\\f]*)?"
# No sentence goes on behind these, but for the stop of "v. 2.0". A form feed, the
# end of a page, stands for them.
FULL_ENDS = "[.!?](?<!\\bv\\.)(?=\\s|$)|\\n{2,}"
# A sentence may end or go on at these: statements often have a line of their
# own without a full stop, while notices are wrapped. A line break stands for them.
PART_ENDS = "[:;](?=\\s|$)"


def marked(text: Column) -> Column:
    """Lower-case words, with ``\\f`` where sentences end and ``\\n`` where they may."""
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), LINE_MARKS, "\n")
    ends = F.regexp_replace(F.regexp_replace(lines, FULL_ENDS, "\f"), PART_ENDS, "\n")
    return F.regexp_replace(ends, "[^\\p{L}\\p{N}\\n\\f]+", " ")


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isalnum() or c == "*" else " " for c in sentence.lower()).split())


def _pattern(sentence: str) -> str:
    """A regular expression for a sentence in normalised form, wrapped or not."""
    return "[ \\n]+".join("[\\s\\S]{1,200}?" if word == "*" else word for word in sentence.split())


def sentence_numbers(rules: list[tuple[str, list[str]]]) -> dict[str, int]:
    """The identifier of each known sentence in normalised form."""
    known = dict.fromkeys(_plain(s) for _, sentences in rules for s in sentences)
    return {sentence: number for number, sentence in enumerate(known)}


def licences(text: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Distinct licences that a text states, in the order of the rules.

    Empty for NULL texts and for those without a known sentence. Other rules
    have the form of ``RULES``, and there must be one at least.
    """
    numbers = sentence_numbers(rules)
    known = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    open_ones = [(f"^{_pattern(s)}$", number) for s, number in numbers.items() if "*" in s]
    orders = ["".join(f" {numbers[_plain(s)]} " for s in sentences) for _, sentences in rules]

    def met(found: Column, order: str) -> Column:
        for longer in sorted({o for o in orders if order in o and o != order}, key=len, reverse=True):
            found = F.replace(found, F.lit(longer), F.lit("|"))
        return F.contains(found, F.lit(order))

    def stated(found: Column) -> Column:
        names = [F.when(met(found, order), F.lit(name)) for order, (name, _) in zip(orders, rules)]
        return F.when(found == "", F.array().cast("array<string>")).otherwise(
            F.array_distinct(F.array_compact(F.array(*names))))

    def number(sentence: Column) -> Column:
        return F.coalesce(F.try_element_at(known, F.regexp_replace(sentence, "[ \\n]+", " ")),
                          *[F.when(sentence.rlike(pattern), F.lit(n)) for pattern, n in open_ones])

    # The longest come first, since a sentence may begin with a shorter one.
    wrapped = "|".join(map(_pattern, sorted(numbers, key=len, reverse=True)))
    sentences = F.regexp_extract_all(marked(text), F.lit(f"(?:^|[\\n\\f]) ?({wrapped})(?= ?(?:[\\n\\f]|$))"), F.lit(1))
    return bound(F.array_join(F.transform(sentences, lambda s: F.format_string(" %d ", number(s))), ""), stated)


def licence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row (doc_id, licence) for each licence that a document states."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", F.explode(licences(F.col("text"))).alias("licence"))
