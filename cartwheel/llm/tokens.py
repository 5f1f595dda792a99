"""Token ids of many texts at once with a public tokenizer file.

Tokenizers split a text before every blank that stands between two words, so a
word has the same ids wherever it occurs.  Arrow finds the distinct words of a
batch, the tokenizer encodes the new ones many to a call, and NumPy puts the ids in
the texts' order.  Where a tokenizer keeps white space, texts with other white space
between words are encoded whole.  Known words are recognised by 64-bit hashes.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.words import hash_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_WORDS = 1_500_000  # about 50 bytes each
WORDS_A_CALL = 256


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_file()


class Encoder:
    """Encodes Arrow arrays of texts and keeps the ids of the words it has seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # Words encoded in one call stand apart by a text of one id that no word holds.
        self.keeps_blanks = len(self._whole(["\n"])[0]) > 0
        self.between = "\n" if self.keeps_blanks else " \0 "
        (self.mark,) = self._whole([self.between])[0]
        # Ids that begin with a blank, in the byte-level spelling of tokens.
        self.blank_first = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.blank_first[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = self.keeps_blanks
        # Word k has the ids from starts[k], lengths[k] of them; keys are sorted hashes, words their k.
        # Word 0 is the line end.
        self.keys, self.words = hash_texts(pa.array(["\n"])), np.zeros(1, np.int64)
        self.ids = np.array([self.mark], np.uint32)
        self.starts, self.lengths, self.uses = np.zeros(1, np.int64), np.ones(1, np.int64), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, many to a call, and add them to the cache."""
        own_blank = self.keeps_blanks and words[0][0] == " "  # either all words here have one or none
        between = "" if own_blank else self.between
        calls = [between.join(words[i:i + WORDS_A_CALL]) + between for i in range(0, len(words), WORDS_A_CALL)]
        ids = np.concatenate(self._whole(calls))
        if own_blank:
            lengths = np.diff(np.flatnonzero(self.blank_first[ids]), append=len(ids))
        else:
            lengths = np.diff(np.flatnonzero(ids == self.mark), prepend=-1) - 1
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.words = np.insert(self.words, at, len(self.starts) + order)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids[ids != self.mark]])

    def _drop_rare(self) -> None:
        """Keep the line end and the more frequent half of the words, at most."""
        kept = self.uses > np.median(self.uses)
        kept[0] = True
        starts, lengths = self.starts[kept], self.lengths[kept]
        ends = np.cumsum(lengths)
        self.ids = self.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]
        self.starts, self.lengths, self.uses = ends - lengths, lengths, np.zeros(len(starts), np.int64)
        known = kept[self.words]
        self.keys, self.words = self.keys[known], (np.cumsum(kept) - 1)[self.words[known]]

    def _find(self, words: pa.Array) -> np.ndarray:
        """The number of each word in the cache; unseen words are added."""
        keys = hash_texts(words)
        new = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys
        if new.any():
            self._learn(keys[new], words.filter(pa.array(new)).to_pylist())
        return self.words[np.searchsorted(self.keys, keys)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids; null is an empty text."""
        if len(self.keys) > CACHE_WORDS:
            self._drop_rare()
        texts = texts.fill_null("").cast(pa.large_string())
        # A line end that has an id becomes a word of its own; the word after it has no blank before it.
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " \n " if self.keeps_blanks else " "), " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        distinct, code = coded.dictionary, coded.indices.to_numpy()
        word = np.zeros(len(distinct), np.int64)
        if self.keeps_blanks:
            blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            line_end = pc.equal(distinct, "\n").to_numpy(zero_copy_only=False)
            blanks = pc.not_equal(pc.binary_length(pc.utf8_trim_whitespace(distinct)), pc.binary_length(distinct))
            odd = (blanks.to_numpy(zero_copy_only=False) | pc.equal(distinct, "").to_numpy(zero_copy_only=False)) & ~line_end
            usual = ~odd & ~line_end
            word[usual] = self._find(pc.binary_join_element_wise(blank, distinct.filter(pa.array(usual)), none))
            word = word[code]
            bare = np.zeros(len(code), dtype=bool)  # words without a blank before them
            bare[bounds[:-1]] = True
            bare[1:] |= line_end[code[:-1]]
            bare &= usual[code]
            bare_codes, back = np.unique(code[bare], return_inverse=True)
            word[bare] = self._find(distinct.take(pa.array(bare_codes)))[back]
        else:
            odd = pc.match_substring(distinct, "\0").to_numpy(zero_copy_only=False)
            word[~odd] = self._find(distinct.filter(pa.array(~odd)))
            word = word[code]
        self.uses += np.bincount(word, minlength=len(self.uses))
        # Texts with odd white space or characters: encode them whole, as one long word each.
        whole = np.flatnonzero(np.logical_or.reduceat(odd[code], bounds[:-1])) if len(texts) else []
        starts, lengths = self.starts[word], self.lengths[word]
        pool = self.ids
        if len(whole):
            ids = self._whole([texts[int(i)].as_py() for i in whole])
            sizes = np.array([len(i) for i in ids])
            own = np.zeros(len(texts), dtype=bool)
            own[whole] = True
            lengths[np.repeat(own, np.diff(bounds))] = 0
            starts[bounds[whole]] = len(pool) + np.cumsum(sizes) - sizes
            lengths[bounds[whole]] = sizes
            pool = np.concatenate([pool, *ids])
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
        return pool[at], np.concatenate([[0], ends])[bounds]


@functools.cache
def encoder(path: str) -> Encoder:
    """The one encoder of this worker process, so its words serve later tasks too."""
    return Encoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each text."""
    return np.insert(ids, offsets[1:], np.uint32(end)), offsets + np.arange(len(offsets))
