"""License statements in documents, found by ordered signature rules.

The rules know the names of licenses, in several forms of statement, and sentences that
only their notices have.  A rule is a regular expression over a text's lower-case words with a label, a
priority and a keyword that is part of whatever the expression matches.  A fast search for the keywords decides which texts the
rules see at all, and a text's own keywords decide which rules run on it.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped: "gnu lesser general public license" is not also the GPL.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.words import LETTERS_AND_DIGITS, slices, text_bytes, word_spans
from cartwheel.sources.tables import read_table

# Phrases reported at every place they stand, whatever else covers them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_GNU = r"( as published by the free software foundation)?( either)?( version| v) ?"
_LATER = "( only| or later)?"
# label: {keyword: patterns of the license's name that never match without the keyword}
NAMES = {
    "agpl": {"affero": rf"(gnu )?affero general public license({_GNU}\d( \d)?)?", "agpl": rf"(gnu )?agpl( ?v?\d( \d)?)?{_LATER}"},
    "lgpl": {"lesser general": rf"(gnu )?lesser general public license({_GNU}\d( \d)?)?", "lgpl": rf"(gnu )?lgpl( ?v?\d( \d)?)?{_LATER}",
             "library general": rf"(gnu )?library general public license({_GNU}\d( \d)?)?"},
    "gpl-3.0": {"general public license": rf"(gnu )?general public license{_GNU}3( 0)?", "gpl": rf"(gnu )?gpl ?v?3( 0)?{_LATER}"},
    "gpl-2.0": {"general public license": rf"(gnu )?general public license{_GNU}2( 0)?", "gpl": rf"(gnu )?gpl ?v?2( 0)?{_LATER}"},
    "gfdl": {"free documentation": r"(gnu )?free documentation license( version \d \d)?", "gfdl": rf"(gnu )?gfdl( \d \d)?{_LATER}"},
    "apache-2.0": {"apache": r"apache (software )?(license )?(version |v)?2( 0)?|apache license"},
    "apache-1.1": {"apache": r"apache (software )?license (version |v)?1 1"},
    "mit": {"mit licen": r"mit licen[sc]e", "mit x11": r"mit x11"},
    "mit-0": {"mit no": r"mit no attribution( license)?"},
    "bsd-2-clause": {"bsd": r"(simplified|freebsd|2 clause|two clause) bsd( license)?|bsd 2 clause( license)?"},
    "bsd-3-clause": {"bsd": r"(new|modified|revised|3 clause|three clause) bsd( license)?|bsd 3 clause( license)?"},
    "bsd-4-clause": {"bsd": r"(original|4 clause|four clause) bsd( license)?|bsd 4 clause( license)?"},
    "bsd": {"bsd": r"bsd (style )?licen[sc]e"},
    "isc": {"isc licen": r"isc licen[sc]e"},
    "mpl-2.0": {"mozilla": r"mozilla public license( version| v)? ?2( 0)?", "mpl 2 0": r"mpl 2 0"},
    "mpl-1.1": {"mozilla": r"mozilla public license( version| v)? ?1 1", "mpl 1 1": r"mpl 1 1"},
    "epl-2.0": {"eclipse": r"eclipse public license( version| v)? ?2( 0)?", "epl 2 0": r"epl 2 0"},
    "epl-1.0": {"eclipse": r"eclipse public license( version| v)? ?1( 0)?", "epl 1 0": r"epl 1 0"},
    "eupl": {"european union public": r"european union public licen[sc]e( v? ?\d \d)?", "eupl": r"eupl( v?\d \d)?"},
    "cddl": {"common development": r"common development and distribution license", "cddl": r"cddl( \d \d)?"},
    "cpl": {"common public": r"common public license", "cpl 1 0": r"cpl 1 0"},
    "artistic": {"artistic license": r"artistic license( \d \d)?"},
    "boost": {"boost software": r"boost software license( version)?( 1 0)?", "bsl 1 0": r"bsl 1 0"},
    "zlib": {"zlib license": r"zlib license", "zlib libpng": r"zlib libpng license"},
    "unlicense": {"unlicense": r"the unlicense|unlicense"},
    "wtfpl": {"wtfpl": r"wtfpl"},
    "python": {"python license": r"python license", "software foundation license": r"python software foundation license",
               "psf license": r"psf license"},
    "openssl": {"openssl license": r"openssl license"},
    "postgresql": {"postgresql license": r"postgresql license"},
    "ofl": {"open font": r"(sil )?open font license( version)?( 1 1)?", "ofl 1": r"ofl 1 \d"},
    "odbl": {"open database": r"open database license", "odbl": r"odbl( 1 0)?"},
    "odc-by": {"open data commons": r"open data commons attribution license", "odc by": r"odc by( 1 0)?"},
    "cc0": {"cc0": r"cc0( 1 0)?( universal)?"},
    "cc-by-nc-nd": {"cc by nc nd": r"cc by nc nd( \d \d)?",
                    "attribution non": r"creative commons attribution non ?commercial no ?deriv\w*( \d \d)?"},
    "cc-by-nc-sa": {"cc by nc sa": r"cc by nc sa( \d \d)?",
                    "attribution non": r"creative commons attribution non ?commercial share ?alike( \d \d)?"},
    "cc-by-nc": {"cc by nc": r"cc by nc( \d \d)?", "attribution non": r"creative commons attribution non ?commercial( \d \d)?"},
    "cc-by-nd": {"cc by nd": r"cc by nd( \d \d)?", "attribution no": r"creative commons attribution no ?deriv\w*( \d \d)?"},
    "cc-by-sa": {"cc by sa": r"cc by sa( \d \d)?", "attribution share": r"creative commons attribution share ?alike( \d \d)?"},
    "creative-commons": {"creative commons": r"creative commons( attribution)?( license)?( \d \d)?"},
    "public-domain": {"public domain": r"(dedicated to|placed in(to)?|in) the public domain"},
    "proprietary": {"proprietary": r"proprietary (and confidential|license)"},
}
# SPDX short names that mean something else outside an SPDX tag.
TAGGED = {"mit": "mit", "mit-0": "mit 0", "isc": "isc", "zlib": "zlib", "openssl": "openssl", "postgresql": "postgresql",
          "apache-1.1": "apache 1 1", "python": "(psf|python) 2 0", "artistic": r"artistic \d 0", "cc-by": r"cc by \d \d"}
_TAG = "spdx license identifier"
# How a text can state a license, strongest first, with the certainty of the statement.
STATEMENTS = [
    (_TAG + r" (?P<name>{name})", 1.0),
    (r"(licensed|released|distributed|published|available) under (the |a )?(terms of )?(the )?(?P<name>{name})", 0.95),
    (r"(subject to|governed by|covered by|terms of) (the )?(?P<name>{name})", 0.85),
    (r"permission is granted .{{0,80}} (?P<name>{name})", 0.8),
    (r"(see|under|with|use) (the )?(?P<name>{name})", 0.7),
    (r"(?P<name>{name})", 0.5),
]


# Sentences that only the notice of a license has: {label: {keyword: pattern}}
NOTICES = {
    "mit": {"free of charge to any person obtaining": r"permission is hereby granted free of charge to any person obtaining a copy"},
    "boost": {"person or organization obtaining": r"permission is hereby granted free of charge to any person or organization obtaining a copy"},
    "bsd": {"source and binary forms": r"redistribution and use in source and binary forms( with or without modification)?( are permitted)?"},
    "bsd-3-clause": {"endorse or promote products": r"neither the names? of (\w+ ){1,40}endorse or promote products"},
    "bsd-4-clause": {"advertising materials mentioning": r"all advertising materials mentioning features or use of this software"},
    "isc": {"modify and or distribute this software": r"permission to use copy modify and or distribute this software for any purpose"},
    "hpnd": {"software and its documentation for any purpose": r"permission to use copy modify( and)?( sell)?( and)? distribute( and sell)? this software and its documentation for any purpose"},
    "postgresql": {"without a written agreement": r"without fee and without a written agreement is hereby granted"},
    "unlicense": {"free and unencumbered software": r"this is free and unencumbered software released into the public domain"},
    "zlib": {"altered source versions": r"altered source versions must be plainly marked as such"},
    "wtfpl": {"changing it is allowed": r"changing it is allowed as long as the name is changed"},
    "beerware": {"you can do whatever you want with this stuff": r"as long as you retain this notice you can do whatever you want with this stuff"},
    "json": {"used for good not evil": r"the software shall be used for good not evil"},
    "artistic": {"under which a package may be copied": r"the intent of this document is to state the conditions under which a package may be copied"},
    "openssl": {"developed by the openssl project": r"this product includes software developed by the openssl project"},
    "apache-1.1": {"developed by the apache software foundation": r"this product includes software developed by the apache software foundation"},
    "apache-2.0": {"except in compliance with the license": r"you may not use this file except in compliance with the license"},
    "gpl": {"either version": r"gnu general public license as published by the free software foundation either version \d( \d)? of the license"},
    "cc0": {"associated a work with this deed": r"the person who associated a work with this deed has dedicated the work to the public domain"},
    "proprietary": {"unauthorized copying": r"unauthorized copying of this (file|software|program)( via any medium)? is strictly prohibited"},
}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    certainty: float


@functools.cache
def rules() -> list[Rule]:
    """Every license in every form of statement, and the notices; a lower number is a higher priority."""
    found = [Rule(label, keyword, re.compile(r"(?<= )" + form.format(name=name) + r"(?= )"), rank, certainty)
             for rank, (form, certainty) in enumerate(STATEMENTS) for label, names in NAMES.items() for keyword, name in names.items()]
    found += [Rule(label, keyword, re.compile(rf"(?<= )(?P<name>{text})(?= )"), 1, 0.95)
              for label, notices in NOTICES.items() for keyword, text in notices.items()]
    # A tag can join several names: "(Apache-2.0 OR MIT)".
    names = "|".join([*TAGGED.values(), *(name for names in NAMES.values() for name in names.values())])
    joined = rf"(?<= ){_TAG} (({names})( with (\w+ ){{1,3}}exception( \d \d)?)? (or|and) )*"
    return found + [Rule(label, _TAG, re.compile(rf"{joined}(?P<name>{name})(?= )"), 0, 1.0) for label, name in TAGGED.items()]


# What a text must hold, in any case, for a phrase or a rule to match in it.
KEYWORDS = "(?i)" + "|".join(sorted({keyword.replace(" ", "[^0-9a-z]+") for keyword in
                                     [_TAG, *PHRASES, *(k for names in [*NAMES.values(), *NOTICES.values()] for k in names)]}))


def detections(words: str, every_rule: list[Rule]) -> list[tuple[int, int, Rule]]:
    """What the rules find in a text's words, without what lies inside a better detection.

    ``words`` has one space between words and one at each end.
    """
    found = [(m.start("name"), m.end("name"), rule) for rule in every_rule if rule.keyword in words for m in rule.pattern.finditer(words)]
    found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label))
    kept: list[tuple[int, int, Rule]] = []
    # The widest places kept, none inside another: in order of their starts and so of their ends.
    starts, ends = [], []
    for start, end, rule in found:
        before = bisect.bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append((start, end, rule))
        first, last = bisect.bisect_left(starts, start), bisect.bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return kept


def _scan(text: str, every_rule: list[Rule]) -> tuple:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)) + " "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = words.find(f" {phrase} ", at + 1)
    kept = detections(words, every_rule)
    labels = base | {rule.label for _, _, rule in kept}
    score = max([0.5 * bool(base), *(rule.certainty for _, _, rule in kept)])
    index = lambda at: words.count(" ", 0, at + 1) - 1
    return (len(places), index(min(places)) if places else None, index(max(places)) if places else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def scan(docs: DataFrame) -> DataFrame:
    """License statements of each document's ``text``; one row for each row given.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain
    phrases, ``labels`` of phrases and rules, ``score`` how certain the clearest
    statement is.  A null or empty text has no words and no labels; null ids stay.
    """
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every_rule = rules()
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                data, offsets = text_bytes(texts)
                starts, _ = word_spans(data, offsets, LETTERS_AND_DIGITS)
                n_words = np.diff(np.searchsorted(starts, offsets))
                rows = [(0, None, None, "", "", 0.0)] * part.num_rows
                for i in np.flatnonzero(pc.match_substring_regex(texts, KEYWORDS).fill_null(False)):
                    rows[i] = _scan(texts[int(i)].as_py(), every_rule)
                n_base, first, last, base, labels, score = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_base, pa.int64()),
                     pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(base, pa.string()),
                     pa.array(labels, pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return docs.select("doc_id", "text").mapInArrow(tasks, SCHEMA)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of the documents table."""
    return scan(read_table(spark, sf_dir, "documents"))
