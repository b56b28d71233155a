"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

END = 0  # the id that ends a document
VOCABULARY = "byte_bpe_50k.json"
#: How the tokenizer spells each byte: as itself if it prints, else as the next of the characters from 256 on.
_PRINTED = {b for b in range(256) if chr(b).isprintable() and b != ord(" ")}
_SPELLING = "".join(chr(b) if b in _PRINTED else chr(256 + sum(i not in _PRINTED for i in range(b))) for b in range(256))
_SIGNS = '.,;:!?#$%&*()"-/'
_PLAIN = re.compile(rf" ?(?:[A-Za-zÀ-ÖØ-öø-ȿ]+|[0-9]+|[{re.escape(_SIGNS)}]+)|\n").fullmatch
#: Kinds of bytes. The first byte of a character stands for it; the others are of no kind, but for letters.
_NONE, _LETTER, _DIGIT, _SIGN, _QUOTE, _VISIBLE, _LINE_END, _SPACE = range(8)
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()]
_TIMES, _DIVIDED = "×÷".encode()[1::2]  # the two signs among the letters
_KNOWN = 1 << 22  # characters of pieces that one worker remembers before it forgets those that it last met long ago
_BATCH = 1 << 21  # characters cut into pieces at a time


def _pairs(firsts: Iterable[int], seconds: Iterable[int]) -> np.ndarray:
    """Marks each pair of different kinds, one of `firsts` and one of `seconds`."""
    marks = np.zeros((8, 8), bool)
    marks[np.ix_(list(firsts), list(seconds))] = True
    np.fill_diagonal(marks, False)
    return marks.ravel()


_SEEN = (_LETTER, _DIGIT, _SIGN, _QUOTE, _VISIBLE)
#: Pairs that the tokenizer never joins.
_APART = _pairs(_SEEN[:3], _SEEN[:3]) | _pairs(_SEEN[:2], [_QUOTE]) | _pairs(_SEEN, [_LINE_END]) | _pairs([_LINE_END], _SEEN)
#: Pairs whose first is never joined to what stands before it.
_OPENS = _pairs([_LINE_END, _SPACE], _SEEN)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """The tokenizer file's text (a few MB), so that only the driver needs the file."""
    return spark.sparkContext.broadcast(Path(path or default_vocabulary()).read_text("utf-8"))


class Encoder:
    """Encodes texts piece by piece, remembering the ids of common pieces
    from one call to the next.

    The byte-level tokenizer never joins letters to digits or signs, nor a
    space before a visible character to what stands before it, so a text can
    be cut there and the ids of its pieces put together again. The result
    equals that of encoding the whole text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model  # for pieces that the tokenizer would not cut
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[0x21:0x7F] = _VISIBLE
        self.kinds[0xC2:0xF5] = _VISIBLE
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        special = set("".join(added))
        for kind, members in ((_DIGIT, "0123456789"), (_SIGN, _SIGNS), (_QUOTE, "'"), (_LINE_END, "\n"), (_SPACE, " ")):
            self.kinds[[ord(c) for c in members if c not in special]] = kind
        self.kinds[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
        self.kinds[0xC3:0xC9] = _LETTER  # À to ȿ
        self.kinds[[t.encode()[0] for t in added]] = _NONE  # spaces before an added token stay together
        self.known: dict[str, int] = {}  # the place of each piece
        self.size = 0  # their characters
        self.ids = np.zeros(0, "<u4")  # those of all known pieces
        self.ends = np.zeros(1, np.int64)  # where those of each piece end, after a zero
        self.met = np.zeros(0, np.int64)  # the batch in which each was last met
        self.batches = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """(pieces of all texts, the first piece of each text and their number)."""
        encoded = [t.encode() for t in texts]
        starts = np.cumsum([0, *map(len, encoded)])
        held = b"".join([*encoded, b"\0\0\0"])
        data = np.frombuffer(held, np.uint8)
        kinds = self.kinds[data]
        letters = np.flatnonzero((data >= 0xC3) & (data < 0xC9))
        signs = (data[letters] == 0xC3) & np.isin(data[letters + 1], [_TIMES, _DIVIDED])
        kinds[letters[signs]] = _VISIBLE
        kinds[letters[~signs] + 1] = _LETTER
        wide = np.flatnonzero(np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3]))
        codes = data[wide].astype(np.int64) << 16 | data[wide + 1].astype(np.int64) << 8 | data[wide + 2]
        kinds[wide[np.isin(codes, _WIDE_SPACES) | np.isin(codes >> 8, _WIDE_SPACES)]] = _NONE
        last = starts[1:] - 1
        kinds[last[kinds[last] >= _LINE_END]] = _NONE  # what follows is another text
        pairs = kinds[:-1] << 3 | kinds[1:]
        cuts = _OPENS[pairs]
        cuts[1:] |= _APART[pairs[:-1]]
        cuts[starts] = False
        at = np.flatnonzero(cuts)
        first = np.searchsorted(at, starts)
        bounds = np.insert(at, first, starts)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(held))
        return pieces, first + np.arange(len(starts))

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, list[str]]:
        """(the place of each piece among the known ones, the new pieces)."""
        distinct = pieces.dictionary_encode()
        words = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        before, known = len(self.known), self.known
        places = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
        new = list(compress(words, (places >= before).tolist()))
        if new:
            plain = [w for w in new if _PLAIN(w)]
            spelled = charmap_decode("\0".join(plain).encode(), "strict", _SPELLING)[0].split(_SPELLING[0])
            found = {w: [t.id for t in self.model.tokenize(s)] for w, s in zip(plain, spelled, strict=False)}
            others = [w for w in new if w not in found]
            found.update(zip(others, self._encode(others), strict=True))
            ids = [found[w] for w in new]
            self.size += sum(map(len, new))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), "<u4"))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids]))
            self.met = np.append(self.met, np.zeros(len(new), np.int64))
        self.batches += 1
        self.met[places] = self.batches
        return places[distinct.indices.to_numpy()], new

    def _learn(self, cut: list[list[str]]) -> list[str]:
        """Make the ids of all words known, each with the space before it.
        Returns the new pieces."""
        return self._look_up(self._cut([" " + " ".join(words) for words in cut])[0])[1]

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of known pieces one after another, where those of each end, after a zero)."""
        begins = self.ends[places]
        sizes = self.ends[places + 1] - begins
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for a null."""
        held, size = [], 0
        for text in texts:
            held.append(text if isinstance(text, str) else "")
            size += len(held[-1])
            if size >= _BATCH:
                yield from self._batch(held)
                held, size = [], 0
        if held:
            yield from self._batch(held)
        pa.default_memory_pool().release_unused()

    def _batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        pieces, first = self._cut(texts)
        places, _ = self._look_up(pieces)
        ids, ends = self._gather(places)
        if self.size > _KNOWN:
            late = self.met > np.median(self.met)
            self.known = {w: i for i, w in enumerate(compress(self.known, late.tolist()))}
            self.size = sum(map(len, self.known))
            self.ids, self.ends = self._gather(np.flatnonzero(late))
            self.met = self.met[late]
        bounds = ends[first].tolist()
        return (ids[a:b] for a, b in pairwise(bounds))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)
