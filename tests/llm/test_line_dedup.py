"""Repeated passages, compared with a plain search for runs of words that stood before."""

import random

from cartwheel.llm import line_dedup


def _left(texts: list[str]) -> list[str]:
    """The words that stay, found by keeping every run of 50 words seen so far."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        cut = [False] * len(words)
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            if run in seen:
                cut[at:at + 50] = [True] * 50
            seen.add(run)
        out.append(" ".join(w for w, gone in zip(words, cut) if not gone))
    return out


def test_passage_with_a_common_sentence(spark):
    # Texts made up of random words.
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    texts = []
    for length in (50, 60, 75, 98, 130):
        for at in (0, 5, length - 45):
            passage = words(length)
            texts += [words(40) + passage[at:at + 45] + words(40), words(30) + passage + words(30), words(20) + passage + words(50),
                      passage, words(9) + passage[5:] + words(9)]
    texts += [" ".join(texts[7]).split() * 2, words(49), words(300)]
    texts.append(texts[-1][:150] + words(1) + texts[-1][151:])
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(line_dedup.deduplicate(spark, docs).collect(), key=lambda r: r["doc_id"])
    assert [" ".join(r["text"].split()) for r in found] == _left(texts)
    assert [r["removed_words"] for r in found] == [len(a.split()) - len(b.split()) for a, b in zip(texts, _left(texts))]
