"""Token ids of texts, and packing by best-two-fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import best_two_fit
from cartwheel.llm.tokens import Encoder, tokenizer_file

_WORDS = ["one", "Two", "three,", "it's", "été", "end.", "42", "a\tb", " x", "<|endoftext|>", "İΣ"]
# Texts made up for these tests: white space of all kinds, NUL characters, repeated and empty texts.
TEXTS = ["a\n\nb  c", "x\ty z\n", " lead", "trail ", "", None, "\n", "a\0b \0 c", "\0", "e ́x", "a \n b", "a b", "a b",
         *(" ".join(random.Random(k).choices(_WORDS, k=60)) for k in range(20)), "long text " * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    encoder = Encoder(tokenizer_file(name))
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):  # the second time with a cache that lost its rare words
        ids, offsets = encoder.encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
        encoder._drop_rare()


def test_plan_takes_every_piece_and_fills_tightly():
    lengths, demand = np.unique(np.random.default_rng(1).integers(1, 300, 5000), return_counts=True)
    patterns = best_two_fit.plan(dict(zip(lengths.tolist(), demand.tolist())), 300)
    assert sum(n * p for p, n in patterns).tolist() == demand.tolist()
    assert all(p @ lengths <= 300 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.01 * (lengths @ demand) / 300
    assert best_two_fit.plan({}, 300) == []


def test_two_pieces_replace_the_smallest():
    # Greedy: 60 + 30 leaves 10; in place of 30, two of 20 fill the sequence.
    (first, copies), *_ = best_two_fit.plan({20: 2, 30: 1, 60: 1}, 100)
    assert first.tolist() == [2, 0, 1] and copies == 1


def test_packed_documents_hold_all_ids(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 7), (None, "no id", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, size int")
    path = tokenizer_file(best_two_fit.TOKENIZER_FILE)
    out = best_two_fit.pack(spark, docs, path).collect()
    tokenizer, want = Encoder(path).tokenizer, []
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048])) for k in range(0, len(ids), 2048)]
    assert sorted((tuple(r)[:5] for r in out), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in out:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert best_two_fit.pack(spark, docs.limit(0), path).count() == 0
