"""Token ids of whole batches of texts, encoded word by word and remembered.

A byte-level vocabulary that splits text into words before it merges never merges across
a single space or line feed between two characters, nor between a letter and the punctuation after it.
So each distinct word is encoded once, by the ``tokenizers`` library, and texts are put
together from their words' ids.  A worker process keeps its encoder, and the words it has
met most often, from one task to the next.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Unicode white space, as a character class for RE2.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SPACE_RUN = f" {_SPACE}|{_SPACE} "
#: A line feed between two characters other than white space, which is a word of its own.
_LINE_END = f"([^{_SPACE[1:]})\n([^{_SPACE[1:]})"
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")
#: A Latin letter and the ASCII punctuation after it; an apostrophe may begin a contraction.
_WORD_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([!-&(-/:-@\[-`{-~])"
REMEMBERED = 250_000  # words whose ids a process keeps


def _gather(codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ranges that the codes name, one range after another, and the ranges' bounds."""
    size = size[codes]
    ends = np.concatenate([[0], np.cumsum(size)])
    return np.repeat(start[codes] - ends[:-1], size) + np.arange(ends[-1]), ends


class WordEncoder:
    """Encodes Arrow string arrays with the vocabulary file at ``path``, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's cores are Spark's to share out
        self._tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._undivided = "|".join(["\0", *added])
        self._codes: dict[str, int] = {}
        self._start, self._size, self._met = (np.zeros(0, np.int64) for _ in range(3))
        self._pool = np.zeros(0, np.uint32)

    def _forget_rare(self) -> None:
        """Keep the half of the words that most batches had; what they had counts half from now on."""
        kept = np.sort(np.argsort(-self._met, kind="stable")[:REMEMBERED // 2])
        at, ends = _gather(kept, self._start, self._size)
        words = list(self._codes)
        self._codes = {words[k]: i for i, k in enumerate(kept.tolist())}
        self._pool, self._start, self._size, self._met = self._pool[at], ends[:-1], self._size[kept], self._met[kept] // 2

    def _codes_of(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self._codes]
        if new:
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self._codes.update(zip(new, range(len(self._codes), len(self._codes) + len(new))))
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            self._start = np.concatenate([self._start, len(self._pool) + np.cumsum(size) - size])
            self._size = np.concatenate([self._size, size])
            self._met = np.concatenate([self._met, np.zeros(len(new), np.int64)])
            self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))])
        codes = np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))
        self._met[codes] += 1
        return codes

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.replace_substring_regex(pieces, _LINE_END, "\\1\0\n\0\\2")
        words = pc.split_pattern(pc.replace_substring_regex(pieces, _WORD_END, "\\1\0\\2"), "\0")
        coded = words.flatten().dictionary_encode()
        codes = self._codes_of(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        at, ends = _gather(codes, self._start, self._size)
        return self._pool[at], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the bounds of each text's ids; a null text has none."""
        if len(self._codes) > REMEMBERED:
            self._forget_rare()
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        whole = np.flatnonzero(pc.match_substring_regex(texts, self._undivided).to_numpy(zero_copy_only=False))
        runs = np.setdiff1d(np.flatnonzero(pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False)), whole)
        plain = np.ones(len(texts), bool)
        plain[whole], plain[runs] = False, False
        # A text with runs of white space is split by the exact rule, the others at every space.
        split = pc.split_pattern(pc.if_else(pa.array(plain), texts, ""), " ")
        bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        firsts = pc.list_element(split, 0).dictionary_encode()
        extra = [_BETWEEN.split(texts[int(row)].as_py()) for row in runs]
        others = pa.array(list(chain.from_iterable(extra)), texts.type).dictionary_encode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        ids, ends = self._encode_distinct(pa.concat_arrays([spaced, firsts.dictionary, others.dictionary]))
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[bounds[:-1]] = firsts.indices.to_numpy() + len(spaced)
        if extra:
            parts = np.split(codes, bounds[1:-1])
            cuts = np.cumsum([len(x) for x in extra])[:-1]
            for row, part in zip(runs, np.split(others.indices.to_numpy() + len(spaced) + len(firsts.dictionary), cuts)):
                parts[row] = part
            codes, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        at, text_ends = _gather(codes, ends[:-1], np.diff(ends))
        ids, bounds = ids[at], text_ends[bounds]
        for row in whole:  # the mark between words or an added token occurs in the text
            own = self._tokenizer.encode(texts[int(row)].as_py(), add_special_tokens=False).ids
            ids = np.insert(ids, bounds[row], np.array(own, np.uint32))
            bounds[row + 1:] += len(own)
        return ids, bounds


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The process's encoder for the vocabulary, with all the words that it knows from earlier tasks."""
    return WordEncoder(path)


def encode_ending(encoder: WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts with ``end_id`` after each, and the bounds of each text's ids."""
    ids, bounds = encoder.encode(texts)
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))
