"""License names: every way to write one is found in a text that holds nothing else."""

import itertools
import random
import re

from cartwheel.llm import licenses


def _texts(parsed) -> list[str]:
    """All texts that a parsed expression matches, with 4 for any digit and none for repeated letters."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([chr(v) if str(k) == "LITERAL" else "4" for k, v in value])
            case "MAX_REPEAT":
                parts.append(["", *_texts(value[2])] if value[1] == 1 else [""])
            case "SUBPATTERN":
                parts.append(_texts(value[3]))
            case "BRANCH":
                parts.append([text for branch in value[1] for text in _texts(branch)])
            case _:
                raise ValueError(kind)
    return ["".join(p) for p in itertools.product(*parts)]


def _labels(spark, texts: list[str]) -> list[tuple[set, float]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(set(r["labels"].split(",")), r["score"]) for r in sorted(licenses.scan(docs).collect(), key=lambda r: r["doc_id"])]


def test_every_name_is_found_alone(spark):
    named = [(label, text) for label, names in licenses.NAMES.items() for name in names.values() for text in _texts(re._parser.parse(name))]
    named += [(label, "SPDX-License-Identifier: " + text) for label, name in licenses.TAGGED.items() for text in _texts(re._parser.parse(name))]
    found = _labels(spark, [text.replace(" ", "-").upper() for _, text in named])
    assert [(label, text) for (label, text), (labels, _) in zip(named, found) if label not in labels] == []


def test_short_and_long_names(spark):
    wanted = {
        "AGPL-3.0": {"agpl"}, "GNU Library General Public License": {"gpl", "lgpl"}, "GPL-3.0-only": {"gpl-3.0"},
        "GNU Lesser General Public License, version 3": {"gpl", "lgpl"},
        "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"}, "mit isc zlib": {""},
        "SPDX-License-Identifier: MIT": {"mit"}, "SPDX-License-Identifier: GPL-3.0-only": {"gpl-3.0"},
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT)": {"gpl-2.0", "mit"},
    }
    found = _labels(spark, list(wanted))
    assert [labels for labels, _ in found] == list(wanted.values())
    assert all(score == 1.0 for text, (_, score) in zip(wanted, found) if text.startswith("SPDX"))


def test_notices_without_a_name(spark):
    wanted = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": {"bsd"},
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": {"bsd-3-clause"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": {"isc"},
        "This is free and unencumbered software released into the public domain.": {"unlicense"},
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose": {"hpnd"},
        "permission is granted to any person": {""}, "source and binary forms": {""},
    }
    assert [labels for labels, _ in _labels(spark, list(wanted))] == list(wanted.values())


def test_overlaps_equal_a_comparison_of_all_pairs():
    rng = random.Random(5)
    words = ["gnu", "lesser", "general", "public", "license", "version", "3", "see", "the", "licensed", "under", "apache", "2", "mit"]
    for size in [0, 1, 40, 2000]:
        text = " " + " ".join(rng.choices(words, k=size) + ["gnu lesser general public license version 3"] * (size // 40)) + " "
        found = [(m.start("name"), m.end("name"), r) for r in licenses.rules() for m in r.pattern.finditer(text)]
        kept = []
        for start, end, rule in sorted(found, key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label)):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert licenses.detections(text, licenses.rules()) == kept
