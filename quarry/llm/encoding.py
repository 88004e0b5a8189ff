"""Token ids of Arrow text columns by a byte-level BPE tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import gc
import itertools
import os
import threading

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.words import return_memory, text_buffer

CACHED_PIECES = 250_000
IDLE_SECONDS = 3
# Lead bytes of ASCII white space and of the longer characters some of which are white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,!?;:")] = True


def _safe_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places that no token of a byte-level BPE tokenizer reaches over.

    Its split pattern ends a token before a single space or line break that stands
    before a visible character, after such a line break, and between an ASCII
    letter or digit and a punctuation mark.  Text borders are cuts too.
    """
    cut = np.zeros(len(data) + 1, bool)
    visible = ~_MAYBE_SPACE[data[1:]]
    cut[:-2] = (data[:-1] == 0x20) & visible
    cut[1:-1] |= _LETTER_OR_DIGIT[data[:-1]] & _MARK[data[1:]]
    plain = ~_MAYBE_SPACE[data[:-2]] & (data[:-2] < 0x80)
    breaks = np.flatnonzero(plain & (data[1:-1] == 0x0A) & visible[1:]) + 1
    cut[breaks] = cut[breaks + 1] = True
    cut[ends] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    Texts are cut where no token reaches over, equal pieces are encoded once by
    the library, and the ids are put together again; the result equals that of
    encoding whole texts, at a fraction of the time.
    When more than ``CACHED_PIECES`` are known, those that came up in one batch only are forgotten.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # piece k has the ids from ends[k] to ends[k + 1]
        self.uses = np.zeros(1 << 16, np.int32)  # in how many batches piece k came up

    def _forget(self) -> None:
        """Keep the pieces that came up most often, half of ``CACHED_PIECES`` at most."""
        uses = self.uses[:len(self.known)]
        least = max(2, int(np.partition(uses, -CACHED_PIECES // 2)[-CACHED_PIECES // 2]) + 1)
        kept = np.flatnonzero(uses >= least)
        pieces = list(self.known)  # in the order of their numbers
        starts, lengths = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        self.known = {pieces[k]: i for i, k in enumerate(kept.tolist())}
        self.ids = np.append(self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], np.zeros(1 << 16, np.uint32))
        self.ends, self.uses = np.append(ends, np.zeros(1 << 16, np.int64)), np.append(uses[kept], np.zeros(1 << 16, np.int32))

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode new pieces and return their numbers."""
        first = len(self.known)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self.ends[first]
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while len(self.ends) <= first + len(pieces):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        while len(self.uses) <= first + len(pieces):
            self.uses = np.concatenate((self.uses, np.zeros_like(self.uses)))
        self.ids[self.ends[first]:ends[-1]] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, ends[-1] - self.ends[first])
        self.ends[first + 1:first + 1 + len(pieces)] = ends
        numbers = range(first, first + len(pieces))
        self.known.update(zip(pieces, numbers, strict=True))
        return np.arange(first, numbers.stop)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and the number of ids before each text (n + 1 values)."""
        if len(self.known) > CACHED_PIECES:
            self._forget()
        data, ends = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        cuts = _safe_cuts(data, ends)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        numbers = np.fromiter(map(self.known.get, distinct, itertools.repeat(-1)), np.int64, len(distinct))
        if len(new := np.flatnonzero(numbers < 0)):
            numbers[new] = self._learn([distinct[i] for i in new.tolist()])
        self.uses[numbers] += 1
        starts = self.ends[numbers]
        places = coded.indices.to_numpy()
        lengths = (self.ends[numbers + 1] - starts)[places]
        before = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(starts[places] - before[:-1], lengths) + np.arange(before[-1])
        return self.ids[at], before[np.searchsorted(cuts, ends)]


_encoders: dict[str, TextEncoder] = {}
_idle: list[threading.Timer] = []


def _release() -> None:
    """Drop all encoders and give their memory back to the system."""
    _encoders.clear()
    gc.collect()
    return_memory()


def text_encoder(path: str) -> TextEncoder:
    """The encoder of one tokenizer file, kept between the tasks of a Python worker.

    It is dropped ``IDLE_SECONDS`` after its last use, so that the stages after that,
    which run in the same workers, have the memory.
    """
    while _idle:
        _idle.pop().cancel()
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    timer = threading.Timer(IDLE_SECONDS, _release)
    timer.daemon = True
    timer.start()
    _idle.append(timer)
    return _encoders[path]
