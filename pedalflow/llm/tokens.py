"""Token ids of whole texts, by any tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: So many words are remembered before rare ones are forgotten (some 40 bytes each), if they are not longer than this.
REMEMBERED, _LONGEST = 400_000, 48


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_in(characters: str) -> np.ndarray:
    """For each value of a byte, whether it is one of ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE, _POINT = _bytes_in("\t\n\v\f\r "), _bytes_in(".,:;!?")
_LETTER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
# Unicode's other white space, as UTF-8, by its first byte.
_WIDE_SPACE = np.array([list(c.encode().ljust(3, b"\0")) for c in (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")])
_WIDE_FIRST = np.isin(np.arange(256), _WIDE_SPACE[:, 0])


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start; ``data`` holds their UTF-8 bytes one after the other.

    A piece is a run of white space and what follows up to the next one. Byte-level
    and word tokenizers alike start a new token there. Nor does a token reach
    from a letter to a full stop or the like, so these start a piece as well,
    and a word is the same piece before any of them.
    """
    space = _SPACE[data]
    wide = np.flatnonzero(_WIDE_FIRST[data])
    if len(wide):
        padded = np.concatenate([data[wide[0]:], np.zeros(2, np.uint8)])
        at = wide - wide[0]
        code = padded[at].astype(np.int32) << 16 | padded[at + 1].astype(np.int32) << 8
        for size, mask in ((2, _WIDE_SPACE[:, 2] == 0), (3, _WIDE_SPACE[:, 2] > 0)):
            known = _WIDE_SPACE[mask] @ np.array([1 << 16, 1 << 8, 1])
            found = wide[np.isin(code if size == 2 else code | padded[at + 2], known)]
            for k in range(size):
                space[found + k] = True
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    points = np.flatnonzero(_POINT[data[1:]]) + 1
    starts[points[_LETTER[data[points - 1]]]] = True
    starts[text_starts] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts, looking up the ids of words it has met before.

    The ids of a text are those of its pieces in a row. Most of a corpus
    consists of recurring pieces: Arrow numbers the distinct ones of some texts
    and finds those that are remembered, the others are encoded, and numpy lines
    up the ids. What is remembered lies in a few arrays, not in Python objects.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._remembered = remembered
        # The words, how many ids each has, these ids in a row, and which words were met again lately.
        self._words = pa.array([], pa.large_string())
        self._sizes, self._ids, self._met = np.zeros(0, np.int64), np.zeros(0, "<u4"), np.zeros(0, bool)

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, ends, content = texts.buffers()
        bounds = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(content or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        if not len(data):
            return [b""] * len(texts)
        starts = piece_starts(data, bounds[:-1][np.diff(bounds) > 0])
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        ids, sizes = self._ids_of(pieces.dictionary)
        which = pieces.indices.to_numpy()
        encoded = _runs(ids, sizes, which).tobytes()
        cuts = 4 * np.append(0, np.cumsum(sizes[which]))[np.searchsorted(starts, bounds)]
        return [encoded[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def _ids_of(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct ``pieces`` in a row, and how many each has."""
        at = pc.fill_null(pc.index_in(pieces, value_set=self._words), -1).to_numpy().astype(np.int64)
        self._met[at[at >= 0]] = True
        new = np.flatnonzero(at < 0)
        words = pieces.take(pa.array(new))
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        at[new] = len(self._sizes) + np.arange(len(new))
        sizes = np.append(self._sizes, np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), "<u4"))
        self._remember(pa.concat_arrays([self._words, words]), sizes, ids)
        return _runs(ids, sizes, at), sizes[at]

    def _remember(self, words: pa.LargeStringArray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Keep ``words``, of which the last are new, but for long ones; if they are too many, only those met again, and new ones."""
        old = len(self._met)
        keep = pc.less_equal(pc.binary_length(words), _LONGEST).to_numpy(zero_copy_only=False).copy()
        met = np.append(self._met, np.zeros(len(words) - old, bool))
        if len(words) > self._remembered:
            keep[:old] &= self._met
            met[:] = False
        self._words, self._sizes, self._ids, self._met = words.filter(pa.array(keep)), sizes[keep], ids[np.repeat(keep, sizes)], met[keep]


def _runs(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """``ids`` holds runs of ``sizes``: the ids of the runs numbered ``which``, in a row."""
    n = sizes[which]
    # The k-th id of a run stands k places after its first, in ``ids`` as in the result.
    return ids[np.repeat((np.cumsum(sizes) - sizes)[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """One encoder per process, so a worker's later tasks find the words of earlier ones."""
    return TextEncoder(path, remembered)


def text_groups(batch: pa.RecordBatch, most_bytes: int = 2 << 20) -> Iterator[tuple[list, pa.Array]]:
    """The batch's (doc_ids, texts) in consecutive groups of about ``most_bytes``, one text at least."""
    sizes = pc.fill_null(pc.binary_length(batch[1]), 0).to_pylist()
    start = size = 0
    for end, n in enumerate(sizes, 1):
        size += n
        if size >= most_bytes or end == len(sizes):
            part = batch.slice(start, end - start)
            yield part[0].to_pylist(), part[1]
            start, size = end, 0
