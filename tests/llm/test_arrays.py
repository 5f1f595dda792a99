"""The NumPy parts: word hashes, token ids, the range coder, packing plans, the context tree."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import cutting_stock, range_coder
from cartwheel.llm.context_tree import ContextTree
from cartwheel.llm.tokens import Encoder, default_tokenizer
from cartwheel.llm.words import BLANK_SEPARATED, LETTERS_AND_DIGITS, hash_words, shingles

# Texts made up for the tests, odd white space included.
TEXTS = ["a b a", "", None, "  lead", "x\ty\n\nz ", "Émile, émile!", "one", "a  b", " \n a", "it's\r\n ok", "nul\x00in a\x00", "w " * 3000]


@pytest.mark.parametrize("table, pattern", [(BLANK_SEPARATED, r"[^\x20\x09-\x0D]+"),
                                            (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_equal_words_have_equal_hashes(table, pattern):
    hashes, bounds = hash_words(pa.array(TEXTS), table)
    lower = table[ord("A")] == ord("a")
    words = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "") if lower else t or "") for t in TEXTS]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_shingles_of_short_texts():
    hashes, bounds = hash_words(pa.array(["a b c", "", "a b c d e f", "a b c"]), BLANK_SEPARATED)
    found, offsets = shingles(hashes, bounds, 5)
    assert offsets.tolist() == [0, 1, 1, 3, 4] and found[0] == found[3] != found[1]


def test_token_ids_equal_the_tokenizer():
    encoder = Encoder(default_tokenizer())
    ids, offsets = encoder.encode(pa.array(TEXTS))
    want = encoder.tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in want]


@pytest.mark.parametrize("ids", [[], [7], [0] * 3000, [65535, 0] * 1500, [65536, 1 << 23, 3] * 900, list(range(2048)), list(np.random.default_rng(3).integers(0, 50257, 5000))])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    blocks = range_coder.encode(ids)
    assert (range_coder.decode(blocks) == ids).all()
    if len(ids):
        n, crc, data = blocks[0]
        with pytest.raises(ValueError):
            range_coder.decode([(n, crc ^ 1, data), *blocks[1:]])


@pytest.mark.parametrize("demand", [{}, {128: 5}, {1: 3}, {65: 4, 63: 4}, {k: 1 + k % 7 for k in range(1, 129)}])
def test_plan_takes_every_piece_once(demand):
    patterns = cutting_stock.plan(demand, 128)
    lengths = np.array(sorted(demand))
    assert all((p * lengths).sum() <= 128 and n > 0 for p, n in patterns)
    assert sum((p * n for p, n in patterns), np.zeros(len(lengths), int)).tolist() == [demand[int(k)] for k in lengths]


def test_context_tree_gives_probabilities():
    text = np.frombuffer(b"abracadabra " * 40, np.uint8).astype(np.int64)
    grams = text[3:] | text[2:-1] << 8 | text[1:-2] << 16 | text[:-3] << 24
    tree = ContextTree(grams, np.ones(len(grams)))
    assert np.allclose((10.0 ** tree.table).sum(axis=1), 1, atol=1e-4)
    row = tree.rows()[ord("b") << 16 | ord("r") << 8 | ord("a")]
    assert tree.table[row].argmax() in (ord("c"), ord(" "))
    assert ContextTree(np.zeros(0, np.int64), np.zeros(0)).table.shape[1] == 256
