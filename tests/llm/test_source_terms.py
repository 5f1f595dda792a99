"""The divergence of sources against a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

from cartwheel.llm import source_terms

SCALE = 10**9


def _plain(rows, min_documents=3, top=200):
    """The definition itself: every term for every pair of sources."""
    found, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        counts = {s: c for (of, s), c in found.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + SCALE * (count[t] + 1) // (total + len(kept)) for t in kept]
        own, usual = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(own[s], own[o])), o.encode()) for o in counts if o != s]
            terms = [(-((p - q) ** 2 // q), t.encode()) for t, p, q in zip(kept, own[s], usual) if counts[s][t] and p > q]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(values)}
    return out


def _rows():
    # Invented texts: a source that holds most rows, repeated rows, nulls, terms that only some sources know.
    r = random.Random(3)
    words = [f"{a}{b}" for a in ("al", "Bé", "co", "du") for b in ("ra", "NI", "soß", "tu", "ve")]
    rows = [(" ".join(r.choices(words[:4 + k % 17], k=k % 40)) + "; 12, x_y", r.choice(["en", "fr"]),
             r.choice(["hot", "hot", "a", "b", "c"])) for k in range(150)]
    return rows + rows[:9] + [(None, "en", "silent"), ("", None, None), ("alra", None, "z"), ("alra", "", None), ("alra", "", "z"),
                              ("one two", "de", "s"), ("alra " * 30_000, "fr", "a")]


def test_divergence_equals_the_definition(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, item string")
    assert {tuple(r) for r in source_terms.divergence(spark, docs).collect()} == _plain(rows)
    assert source_terms.divergence(spark, docs.limit(0)).count() == 0


def test_only_top_terms_are_listed(spark):
    docs = spark.createDataFrame(_rows(), "text string, lang string, source string")
    assert {tuple(r) for r in source_terms.divergence(spark, docs, 2, 3).collect()} == _plain(_rows(), 2, 3)
