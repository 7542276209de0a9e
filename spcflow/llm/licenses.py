"""Detection of license and copyright notices by ordered signature rules.

Rules are regular expressions over a text's words. A rule runs only if its keyword occurs in the
text. Where detections overlap, rules of higher priority win: a detection whose words all lie
inside a kept one is dropped, so "GNU Lesser General Public License version 2.1" is not also
reported as some other, less specific license.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package

#: Phrases that are always counted, with their labels, whatever other rules find there.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl",
                "all rights reserved": "reserved"}

#: License families: label, keyword, names and short names (regular expressions over words, with
#: "." and "-" read as spaces), and versions.
FAMILIES = [
    ("gpl", "gpl", r"gnu gpl|gpl", "1 2 3"),
    ("gpl", "general public", r"(?:gnu )?general public license", "1 2 3"),
    ("lgpl", "lgpl", r"gnu lgpl|lgpl", "2 2.1 3"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public license", "2 2.1 3"),
    ("agpl", "agpl", r"gnu agpl|agpl", "1 3"),
    ("agpl", "affero", r"(?:gnu )?affero general public license", "1 3"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)? license|apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public license", "1.0 1.1 2.0"),
    ("mpl", "mpl", r"mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public license", "1.0 2.0"),
    ("epl", "epl", r"epl", "1.0 2.0"),
    ("eupl", "european union", r"european union public licen[cs]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", r"eupl", "1.0 1.1 1.2"),
    ("cddl", "cddl", r"cddl", "1.0 1.1"),
    ("cddl", "common development", r"common development and distribution license", "1.0 1.1"),
    ("cpl", "common public", r"common public license", "1.0"),
    ("artistic", "artistic", r"(?:perl )?artistic license|artistic", "1.0 2.0"),
    ("afl", "academic free", r"academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", r"open software license", "1.0 1.1 2.0 2.1 3.0"),
    ("ofl", "open font", r"(?:sil )?open font license", "1.0 1.1"),
    ("bsl", "boost", r"boost software license", "1.0"),
    ("busl", "business source", r"business source license", "1.0 1.1"),
    ("sspl", "server side", r"server side public license", "1"),
    ("odbl", "open database", r"(?:odc )?open database license", "1.0"),
    ("psf", "python software", r"python software foundation license", "2"),
    ("lppl", "latex project", r"latex project public license", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope", r"zope public license", "1.1 2.0 2.1"),
    ("qpl", "q public", r"q public license", "1.0"),
    ("ms-pl", "microsoft public", r"microsoft public license", "1.0"),
    ("ecl", "educational community", r"educational community license", "1.0 2.0"),
    ("unicode", "unicode", r"unicode license agreement|unicode license", "3"),
]
#: Short names that mean a license even without a version.
SHORT_NAMES = {"gpl", "lgpl", "agpl", "mpl", "eupl", "cddl"}
#: Creative Commons conditions, as short codes and in words, and the licenses' versions.
COMMONS = {"by": "attribution", "by sa": "attribution share ?alike",
           "by nc": "attribution non ?commercial", "by nd": "attribution no ?deriv(?:ative)?s",
           "by nc sa": "attribution non ?commercial share ?alike",
           "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
#: Licenses and notices without versions: label, keyword, wording.
NOTICES = [
    ("mit", "mit", r"(?:the )?mit licen[cs]e|licensed under (?:the )?mit|license mit"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person"),
    ("isc", "isc", r"(?:the )?isc licen[cs]e"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software"),
    ("bsd", "bsd", r"(?:new |modified |simplified |revised )?bsd licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[cs]e)?|bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: licen[cs]e)?|bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: licen[cs]e)?|bsd 4 clause"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc", "creative commons", r"creative commons(?: licen[cs]e)?"),
    ("public-domain", "public domain",
     r"(?:released|dedicated|placed) (?:in|into|to) the public domain|public domain dedication"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("zlib", "as is", r"provided as is without any express or implied warranty"),
    ("apache-2.0", "www apache org", r"www apache org licenses license 2 0"),
    ("warranty", "warrant", r"without warrant(?:y|ies)(?: of any kind)?"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    ("copyright", "copyright", r"copyright (?:holders?|owners?|notice)"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
    ("proprietary", "unauthori", r"unauthori[sz]ed (?:copying|reproduction|distribution)"),
    ("no-reproduction", "reproduced", r"(?:may|must) not be reproduced"),
    ("no-reproduction", "reproduc", r"no part of this \w+ may be reproduced"),
    ("permission", "permission", r"(?:used|reprinted|reproduced) (?:with|by) (?:the )?permission"),
    ("terms", "terms", r"subject to the terms (?:and conditions )?of"),
    ("gpl", "free software", r"this program is free software you can redistribute it"),
    ("lgpl", "free software", r"this library is free software you can redistribute it"),
    ("apache-2.0", "contributor license", r"under one or more contributor license agreements"),
    ("apache-2.0", "applicable law", r"unless required by applicable law or agreed to in writing "
     r"software distributed under the license"),
    ("apache", "under", r"(?:licensed|released|distributed) under (?:the )?apache"),
    ("epl", "under", r"(?:licensed|released|distributed) under (?:the )?epl"),
    ("mit", "substantial portions", r"included in all copies or substantial portions"),
    ("bsd", "redistributions", r"redistributions of source code must retain"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked"),
    ("bsl-1.0", "permission is hereby",
     r"permission is hereby granted free of charge to any person or organization"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software"),
    ("ofl", "font software", r"font software .{0,80}may be sold by itself"),
    ("gfdl", "invariant", r"no invariant sections"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("cc0", "neighbo", r"waived all copyright and related or neighbou?ring rights"),
    ("json", "not evil", r"shall be used for good not evil"),
    ("hpnd", "permission to use", r"permission to use copy modify and distribute this software and "
     r"its documentation"),
    ("fsfap", "royalty", r"with or without modification are permitted in any medium without royalty"),
    ("public-domain", "public domain", r"(?:is|are) (?:now )?in the public domain"),
    ("some-reserved", "some rights", r"some rights reserved"),
    ("no-reproduction", "rewritten", r"may not be published broadcast rewritten or redistributed"),
    ("non-commercial", "commercial", r"for (?:personal )?(?:and )?non ?commercial use only"),
    ("permission", "written", r"without (?:the )?(?:prior |express )*written (?:permission|consent)"),
    ("warranty", "warranty", r"without any warranty"),
    ("mit", "spdx", r"spdx license identifier mit"),
]
OR_LATER = r"(?: or (?:any )?later(?: version)?| or \(?at your option\)? any later version)?"
#: Bytes that belong to no word, and capital letters, as a translation table.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
             for b in range(256))


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


def _rule(priority: int, label: str, keyword: str, wording: str, confidence: float) -> Rule:
    return Rule(priority, label, keyword.encode(),
                re.compile(rf"(?<![^ ])(?:{wording})(?![^ ])".encode()), confidence)


@cache
def signature_rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword: versioned names come first, then names, then notices, then the base
    phrases."""
    rules = []
    for label, keyword, names, versions in FAMILIES:
        for version in versions.split():
            digits = version.replace(".", " ") if not version.endswith(".0") else (
                f"{version[:-2]}(?: 0)?")
            label_of = f"{label}-{version}"
            # "apache2" names the web server's package, not a license
            bare = " " if keyword == "apache" else " ?"
            for lead, confidence in ((" version ", 1.0), (" ?v", 0.95), (" ?v ", 0.9), (bare, 0.9)):
                rules.append(_rule(4, label_of, keyword,
                                   f"(?:{names}){lead}{digits}{OR_LATER}", confidence))
        if keyword in SHORT_NAMES:
            rules.append(_rule(3, label, keyword, names, 0.8))
        if "license" in names or "licen[cs]e" in names:
            full = "|".join(n for n in re.split(r"\|(?![^(]*\))", names) if "licen" in n)
            rules.append(_rule(3, label, keyword, full, 0.8))
    for (code, words), version in product(COMMONS.items(), COMMONS_VERSIONS.split()):
        label = f"cc-{code.replace(' ', '-')}-{version}"
        digits = version.replace(".", " ")
        rules.append(_rule(4, label, "cc by", f"cc {code} {digits}", 1.0))
        rules.append(_rule(4, label, "creative commons",
                           f"creative commons {words} {digits}(?: \\w+)?(?: licen[cs]e)?", 1.0))
    rules += [_rule(3, f"cc-{code.replace(' ', '-')}", "cc by", f"cc {code}", 0.8)
              for code in COMMONS]
    rules += [_rule(2, *notice, 0.7) for notice in NOTICES]
    rules += [_rule(1, label, phrase, phrase, 0.6) for phrase, label in BASE_PHRASES.items()]
    by_keyword = defaultdict(list)
    for rule in rules:
        by_keyword[rule.keyword].append(rule)
    return dict(by_keyword)


class Intervals:
    """Intervals of a text, to tell whether a further one lies inside any of them.

    Only those that lie in no other one are remembered. Their starts and ends then rise together, so
    the one to compare with is found by bisection.
    """

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Adds an interval, unless it lies inside an earlier one; tells whether it was added."""
        before = bisect_right(self.starts, start) - 1
        if before >= 0 and self.ends[before] >= end:
            return False
        inside = slice(bisect_left(self.starts, start), bisect_right(self.ends, end))
        self.starts[inside], self.ends[inside] = [start], [end]
        return True


def scan(text: str) -> tuple:
    """(words, base places, first and last base place, base labels, labels, score) of a text."""
    words = b" ".join(text.encode().translate(FOLD).split())
    found, places, base = [], [], set()
    for keyword, rules in signature_rules().items():
        if keyword in words:
            found += [(-rule.priority, hit.start() - hit.end(), hit.start(), hit.end(), rule)
                      for rule in rules for hit in rule.pattern.finditer(words)]
    kept, labels, score = Intervals(), set(), 0.0
    for *_, start, end, rule in sorted(found, key=lambda hit: hit[:4]):
        if rule.priority == 1:
            places.append(start)
            base.add(rule.label)
        if kept.add(start, end):
            labels.add(rule.label)
            score = max(score, rule.confidence)
    first, last = min(places, default=None), max(places, default=None)
    return (words.count(b" ") + 1 if words else 0, len(places),
            None if first is None else words.count(b" ", 0, first),
            None if last is None else words.count(b" ", 0, last),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (the first and last of these places, in words from 0, or
    null), ``base_labels`` and ``labels`` (sorted, comma-joined), and ``score``, the confidence of
    the surest detection.

    Whole texts are scanned where they are read, without a shuffle. Null and empty texts have no
    words and no labels; repeated rows are scanned each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
               "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(),
               "score": pa.float64()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            values = zip(*map(scan, texts_of(batch, text)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *map(pa.array, values, columns.values())],
                names=[key, *columns])

    return docs.select(key, text).mapInArrow(
        scanned, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")
