"""License detection by ordered signature rules.

Hundreds of patterns, each behind a keyword that must occur first, report where a
text names a license. Where detections overlap, one that lies inside a stronger one
is dropped: strength is the rule's place in order, then length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audora.llm.common import bound_batches

# Labels, the keyword that gates their rules, and patterns of the names in use.
# Patterns see lower-case words parted by single spaces.
NAMES: dict[str, tuple[str, list[str]]] = {
    "agpl": ("affero", ["gnu affero general public", "affero general public", "affero gpl"]),
    "apache": ("apache", ["apache software", "apache 2 0", "apache"]),
    "artistic": ("artistic", ["artistic 2 0", "perl artistic", "clarified artistic", "artistic"]),
    "beerware": ("beer", ["beer ware", "beerware"]),
    "boost": ("boost", ["boost software", "boost"]),
    "bsd": ("bsd", ["(?:new|revised|modified|simplified|original) bsd", "[0234] clause bsd", "bsd [0234] clause", "freebsd", "bsd style", "bsd"]),
    "cc0": ("cc0", ["cc0 1 0 universal", "cc0"]),
    "cddl": ("common development", ["common development and distribution"]),
    "cecill": ("cecill", ["cecill [abc]", "cecill"]),
    "cpl": ("common public", ["common public"]),
    "epl": ("eclipse", ["eclipse public", "eclipse distribution"]),
    "eupl": ("european union", ["european union public"]),
    "gfdl": ("free documentation", ["gnu free documentation", "free documentation"]),
    "gpl": ("gpl", ["gnu gpl", "gpl ?v?[123](?: 0)?", "gpl"]),
    "isc": ("isc", ["isc"]),
    "lgpl": ("lesser", ["gnu lesser general public", "lesser general public", "lesser gpl"]),
    "lppl": ("latex", ["latex project public"]),
    "mit": ("mit", ["mit x11", "mit expat", "mit style", "mit"]),
    "mpl": ("mozilla", ["mozilla public"]),
    "ms-pl": ("microsoft", ["microsoft public", "microsoft reciprocal"]),
    "odbl": ("open d", ["open database", "open data commons(?: open database| attribution)?"]),
    "ofl": ("open font", ["sil open font", "open font"]),
    "openssl": ("openssl", ["openssl", "openssl and ssleay"]),
    "osl": ("open software", ["open software"]),
    "php": ("php", ["php"]),
    "postgresql": ("postgresql", ["postgresql"]),
    "psf": ("python", ["python software foundation", "python"]),
    "ruby": ("ruby", ["ruby"]),
    "sleepycat": ("sleepycat", ["sleepycat"]),
    "unlicense": ("unlicense", ["the unlicense", "unlicense"]),
    "vim": ("vim", ["vim"]),
    "w3c": ("w3c", ["w3c software(?: notice and)?", "w3c"]),
    "wtfpl": ("wtfpl", ["wtfpl"]),
    "zlib": ("zlib", ["zlib libpng", "zlib"]),
    "zpl": ("zope", ["zope public"]),
}

# The parts that follow "CC" or "Creative Commons", written out or abbreviated.
_BY, _NC, _ND, _SA = "(?:attribution|by)", "(?:non ?commercial|nc)", "(?:no ?deriv(?:ative)?s?(?: works)?|nd)", "(?:share ?alike|sa)"
CREATIVE_COMMONS = {
    "cc-by": f"{_BY}(?! (?:{_NC}|{_ND}|{_SA}) )",
    "cc-by-nc": f"{_BY} {_NC}(?: {_SA}| {_ND})?",
    "cc-by-nd": f"{_BY} {_ND}",
    "cc-by-sa": f"{_BY} {_SA}",
}

# Abbreviations that don't hold the keyword of the name in full; a version may follow.
ABBREVIATED = {
    "agpl": "agpl", "apache": "asl", "cddl": "cddl", "cpl": "cpl", "epl": "epl", "eupl": "eupl", "gfdl": "gfdl", "lgpl": "lgpl", "lppl": "lppl",
    "mpl": "mpl", "ms-pl": "ms pl", "odbl": "odbl", "ofl": "ofl", "osl": "osl", "psf": "psf", "zpl": "zpl",
}

# Label, keyword and pattern of every name.
_NAMED = [
    *((label, keyword, name) for label, (keyword, names) in NAMES.items() for name in names),
    *((label, start, rf"{start} {parts}(?: \d \d)?(?: international| unported| generic)?") for start in ("cc", "creative commons") for label, parts in CREATIVE_COMMONS.items()),
    *((label, short, rf"(?:gnu )?{short}(?: ?v?\d(?: \d)*)?") for label, short in ABBREVIATED.items()),
]

# Names that are ordinary words, or things without a license. Only a word for license, a
# version after a license's verb, or that verb itself makes a license of them.
ORDINARY = {"apache", "artistic", "boost", "isc", "openssl", "php", "postgresql", "python", "ruby", "sleepycat", "vim", "w3c", "zlib"}
# "Python license plates" and the like are no licenses.
_LICENSE = r" licen[sc]e(?! (?:plates?|keys?|fees?|numbers?|servers?|tests?|exams?|holders?) )"

# How a text states a license, strongest first; {} stands for a name.
STATEMENTS = [
    rf"licensed under (?:the )?(?:terms of )?(?:the )?{{}}(?:{_LICENSE})?(?: (?:version |v)?\d(?: \d)*)?",
    rf"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{{}}(?:{_LICENSE})?(?: (?:version |v)?\d(?: \d)*)?",
    rf"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?{{}}(?:{_LICENSE})?",
    r"spdx licen[sc]e identifier {}(?: \d)*",
    rf"{{}}{_LICENSE}(?: (?:version |v)?\d(?: \d)*)?",
    r"licen[sc]e {}(?: \d)*",
]

# Sentences and addresses that belong to one license each.
TEXTS: list[tuple[str, str, str]] = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "general public", r"(?<!lesser )(?<!affero )(?:gnu )?general public licen[sc]e(?: (?:version |v)?\d(?: \d)*)?"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "this library", "this library is free software you can redistribute it and or modify it"),
    ("apache", "apache", "www apache org licenses license 2 0"),
    ("gpl", "gnu", "www gnu org licenses(?: old licenses)? gpl"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?: sa| nd)? \d"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("mpl", "mozilla", "mozilla org mpl"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:released into|placed in|dedicated to) the public domain"),
    ("proprietary", "rights reserved", "all rights reserved"),
]

# Phrases whose every place is counted, besides the rules.
PHRASES = {"mit": b"mit license", "apache": b"apache license", "gpl": b"general public license"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str


def _stated(place: int, statement: str, name: str) -> str:
    """A statement's pattern for one name; between a weaker verb and an ordinary word, the license must be named as such."""
    if place in (1, 2) and name in ORDINARY:
        statement = statement.replace(f"(?:{_LICENSE})?", _LICENSE)
    return statement.format(name)


RULES = [
    *(Rule(label, keyword, text) for label, keyword, text in TEXTS),
    *(Rule(label, keyword, _stated(place, statement, name)) for place, statement in enumerate(STATEMENTS) for label, keyword, name in _NAMED),
]

# Without one of these no rule can match.
_ANY = re.compile(rb"licen[sc]|under |subject to|governed by|covered by|permission|redistribut|free software|unencumbered|creativecommons|public domain|rights reserved|apache|gnu|mozilla")

#: ASCII bytes other than letters and digits part words; A-Z become a-z; all other bytes stay.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

SCANNED = "n_words long, phrases array<struct<label:string,word:long>>, licenses array<struct<label:string,first_word:long,last_word:long,matched:string>>"


def scan(docs: DataFrame, text: str = "text", out: str = "licenses") -> DataFrame:
    """``docs`` with struct column ``out``: where each whole text names a license.

    ``n_words``: its words; ``phrases``: every place of a phrase of ``PHRASES``, by
    its first word; ``licenses``: detections left after suppression, in text order.
    Words count from 0. Null and empty texts have none. A column named ``out`` is
    replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf(SCANNED)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = _compiled()
        for texts in batches:
            yield pd.DataFrame([_scanned(t, rules) for t in texts], columns=["n_words", "phrases", "licenses"])

    return docs.withColumn(out, found(F.col(text)))


@cache
def _compiled() -> list[tuple[int, str, str, re.Pattern]]:
    """Place, label, keyword and pattern of each rule, compiled once for all tasks of a worker."""
    return [(place, r.label, r.keyword, re.compile(rf"(?<= ){r.pattern}(?= )")) for place, r in enumerate(RULES)]


def _scanned(text: str | None, rules: list[tuple[int, str, str, re.Pattern]]) -> tuple[int, list[dict], list[dict]]:
    words = (text or "").encode().translate(NORMAL).split()
    line = b" %b " % b" ".join(words)
    if not _ANY.search(line):
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    word = lambda at: int(np.searchsorted(gaps, at, "right")) - 1
    phrases = [{"label": label, "word": word(m.start() + 1)} for label, phrase in PHRASES.items() for m in re.finditer(rb"(?= %b )" % phrase, line)]
    # One character for each byte, so that places agree.
    plain = line.decode("latin-1")
    matches = [(place, m.start() - m.end(), m.start(), label, m[0]) for place, label, keyword, pattern in rules if keyword in plain for m in pattern.finditer(plain)]
    spans = [{"label": label, "first_word": word(start), "last_word": word(start - length - 1), "matched": found.encode("latin-1").decode()} for _, length, start, label, found in strongest(matches)]
    return len(words), sorted(phrases, key=lambda p: p["word"]), spans


def strongest(matches: list[tuple[int, int, int, str, str]]) -> list[tuple[int, int, int, str, str]]:
    """Matches ``(rule's place, minus length, start, ...)`` that lie inside no stronger one, in text order."""
    starts, ends, kept = np.empty(0, np.int64), np.empty(0, np.int64), []
    for match in sorted(matches):
        start, end = match[2], match[2] - match[1]
        if not ((starts <= start) & (ends >= end)).any():
            kept.append(match)
            starts, ends = np.append(starts, start), np.append(ends, end)
    return sorted(kept, key=lambda m: m[2])
