"""Licence scans: known sentences become identifiers, and ordered rules read licences from their sequence."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame

from fleetpulse.llm.texts import map_texts

#: Beginnings of single words of which every known sentence has at least one, so that line breaks and marks between words do not matter.
HINTS = re.compile(r"\b(?:licen|copyright|permission|redistribut|reserved|provided|liable|endorse|domain|spdx|gnu|cc|creative)")

#: Known licence sentences, normalised: lower case, no punctuation but dots inside numbers, single blanks.
#: Each identifier is followed by the pattern that a whole sentence must match.
SENTENCES = {
    "spdx": r"spdx license identifier (?P<name>[a-z0-9.+ ]+)",
    "copyright": r"(portions )?copyright( c)?( \d{4})*( .*)?",
    "reserved": r"all rights reserved",
    "mit-title": r"(the )?(mit|expat) license( mit)?",
    "mit-notice": r".*\b(licensed|released|distributed|available|published|provided|covered) .*\b((mit|expat) license\b.*|under (the )?(mit|expat))",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.*",
    "warranty": r"(the|this) software is provided .*as is.*",
    "liability": r"in no event shall .* be liable .*",
    "apache-title": r"apache license( version)? 2(\.0)?( january 2004)?.*",
    "apache-notice": r".*\b(licensed|released|distributed|available|published|provided|covered) .*\bapache (software )?license( v| version)? ?2(\.0)?.*",
    "apache-use": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at.*",
    "gpl-title": r"gnu general public license( version (?P<version>\d(\.\d)?).*)?",
    "lgpl-notice": r".*\bgnu (lesser|library) general public license.*?(\bv(ersion)? ?(?P<version>\d(\.\d)?).*)?",
    "agpl-notice": r".*\bgnu affero general public license.*?(\bv(ersion)? ?(?P<version>\d(\.\d)?).*)?",
    "gpl-notice": r".*\bgnu (general public license|gpl)\b.*?(\bv(ersion)? ?(?P<version>\d(\.\d)?).*)?",
    "bsd-notice": r".*\b(licensed|released|distributed|available|published|provided|covered) .*\b(?P<version>[234])? ?(clause )?bsd (style )?license.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided .*",
    "bsd-source": r"(\d )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(\d )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r"(\d )?neither the name of .* may be used to endorse or promote products .*",
    "mpl-notice": r".*\bmozilla public license.*?(\bv(ersion)? ?\.? ?(?P<version>\d(\.\d)?).*)?",
    "cc0-notice": r".*\b(cc0|creative commons zero)\b.*",
    "cc-notice": r".*\b(under (an? |the )?)?(cc|creative commons) ?(?P<kind>by( (nc|sa|nd))*)( (?P<version>\d\.\d)\b.*|( license\b.*)?)",
    "cc-name": r".*\bcreative commons attribution(?P<long>( (noncommercial|non commercial|sharealike|share alike|noderivatives|noderivs))*)( (?P<version>\d\.\d))?\b.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public-domain": r"(.*\b(dedicated|released|placed|put)|(this|the) (work|software|program|code|source|text|file|document|data|image|book)s?( is| are| has been| have been)?) .*\b(in|into|to) the public domain\b.*",
}
#: Words that turn a sentence about a licence into its opposite.
NEGATED = re.compile(r"\b(not|never|neither|cannot|no longer|[a-z]+n t)\b")

#: Licences by the sentence identifiers that spell them, in order. The first rule that fits at a
#: sentence wins; any others may lie between the sentences of a rule. {version} and {kind} are read from the text.
RULES = [
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-title", "mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-title",)),
    ("LGPL{version}", ("lgpl-notice",)),
    ("AGPL{version}", ("agpl-notice",)),
    ("GPL{version}", ("gpl-notice",)),
    ("GPL{version}", ("gpl-title",)),
    ("BSD{version}", ("bsd-notice",)),
    ("MPL{version}", ("mpl-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("CC-{kind}{version}", ("cc-notice",)),
    ("CC-{kind}{version}", ("cc-name",)),
    ("Unlicense", ("unlicense",)),
    ("Public-Domain", ("public-domain",)),
    ("{name}", ("spdx",)),
    ("All-Rights-Reserved", ("reserved",)),
]
#: Long names of Creative Commons terms and their short forms.
TERMS = {"noncommercial": "NC", "non commercial": "NC", "sharealike": "SA", "share alike": "SA", "noderivatives": "ND", "noderivs": "ND"}

PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
#: Sentences that name a licence and mean nothing if negated.
NOTICES = {name for name in SENTENCES if name.endswith("-notice")} | {"cc-name", "public-domain"}
#: An SPDX tag is a sentence by itself, from its name to the end of the licence expression.
TAG = re.compile(r"(?i)(\bspdx-license-identifier:[ \t]*\(*[\w.+-]*\w\+?(?:[ \t)]+(?:and|or|with)[ \t(]+[\w.+-]*\w\+?)*\)*)")
#: Marks of source-code comments and quotations at the beginning of a line, and those that close a comment.
COMMENT = re.compile(r"(?im)^[ \t]*(?:(?://|/\*|<!--|--|[*#;%>|!])[*#;%!/-]*|(?:dnl|rem)\b)[ \t]?|\*+/|-->")
#: Sentences end at . ! ? ; : before white space (but not after "v."), at blank lines, and before lines that
#: begin a list item or a sentence of their own. All other lines go on in the next one.
BREAK = re.compile(
    r"(?i)(?<=[.!?;:])(?<!\bv\.)\s+|\n\s*\n|\n(?=\s*(?:[-*\u2022]\s|\(?(?:\d+|[a-z])[.)]\s"
    r"|copyright\b|\(c\)|\u00a9|all rights reserved|permission |redistribution|(?:dual-)?licensed |released |spdx))"
)
NOISE = re.compile(r"(?<!\d)\.|\.(?!\d)|[^\w.+]+")


def normalise(sentence: str) -> str:
    return " ".join(NOISE.sub(" ", sentence.lower()).split())


def sentences(text: str) -> list[str]:
    """The sentences of a text in order, without comment marks, SPDX tags among them."""
    return [s for k, part in enumerate(TAG.split(COMMENT.sub("", text))) for s in ([part] if k % 2 else BREAK.split(part))]


def identify(sentence: str) -> tuple[str, dict] | None:
    """The identifier of a known sentence and what it names, or None."""
    if TAG.fullmatch(sentence):
        return "spdx", {"written": " ".join(sentence.split(":", 1)[1].split())}
    text = normalise(sentence)
    if not HINTS.search(text):
        return None
    for name, pattern in PATTERNS:
        if found := pattern.fullmatch(text):
            denied = name in NOTICES and NEGATED.search(text)
            return None if denied else (name, {k: v for k, v in found.groupdict().items() if v})
    return None


def licence_name(name: str, named: dict) -> str:
    """Fill the version and kind that a sentence names into a rule's licence name."""
    kind = named.get("kind", "by").upper().replace(" ", "-")
    for long, short in TERMS.items():
        if long in named.get("long", ""):
            kind += f"-{short}"
    version = named.get("version", "")
    if version and "." not in version and not name.startswith("BSD"):
        version += ".0"
    tail = f"-{version}" if version else ""
    spdx = named.get("written") or named.get("name", "").replace(" ", "-").upper()
    return name.format(version=tail + "-Clause" * bool(tail and name.startswith("BSD")), kind=kind, name=spdx)


def scan(text: str) -> tuple[list[str], list[str]]:
    """The licences of a text in order of appearance, and the identifiers of its licence sentences."""
    if not HINTS.search(text.lower()):
        return [], []
    found = [(k, *hit) for k, s in enumerate(sentences(text)) if (hit := identify(s))]
    licences, at = [], 0
    while at < len(found):
        for name, rule in RULES:
            used = match_rule(found, at, rule)
            if used:
                named = {k: v for j in used for k, v in found[j][2].items()}
                licences.append(licence_name(name, named))
                at = used[-1]
                break
        at += 1
    return list(dict.fromkeys(licences)), [f[1] for f in found]


def match_rule(found: list[tuple], at: int, rule: tuple[str, ...]) -> list[int] | None:
    """Where the sentences of ``rule`` lie, the first of them at ``at``; None if one is missing.

    They may be any distance apart, but not beyond another beginning of the rule.
    """
    if found[at][1] != rule[0]:
        return None
    used = [at]
    for wanted in rule[1:]:
        near = next((j for j in range(used[-1] + 1, len(found)) if found[j][1] in (wanted, rule[0])), None)
        if near is None or found[near][1] != wanted:
            return None
        used.append(near)
    return used


def scan_licences(docs: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Scan every whole text for licences.

    The result has ``columns`` of ``docs`` (name to expression), ``licences``
    (names in order of first appearance) and ``sentences`` (identifiers of the
    recognised licence sentences, in order). Both are empty for texts without a
    known licence sentence, null and empty ones among them.
    """
    return map_texts(docs, columns, "licences array<string>, sentences array<string>", lambda: lambda texts: [list(v) for v in zip(*map(scan, texts))] or [[], []])
