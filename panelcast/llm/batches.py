"""Words of whole Arrow batches as arrays, for the operators that run in Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maps the bytes of A-Z to lower case, and white space to a space; other UTF-8 bytes stay.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def lower_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts with A-Z in lower case, and where each text's words begin and end.

    Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``; null reads as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN))
    texts = pa.LargeStringArray.from_buffers(len(texts), places, spaced, None, 0, texts.offset)
    lists = pc.split_pattern(texts, " ")
    words, offsets = lists.flatten(), np.asarray(lists.offsets)
    full = pc.not_equal(words, "")
    bounds = np.concatenate([[0], np.cumsum(np.asarray(full.cast(pa.int8())), dtype=np.int64)])[offsets - offsets[0]]
    return words.filter(full).dictionary_encode(), bounds


def distinct_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each entry of the dictionary, the same in every process."""
    entries = words.dictionary.to_pylist()
    return np.fromiter(map(xxhash.xxh64_intdigest, entries), np.uint64, len(entries))


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return distinct_hashes(words)[np.asarray(words.indices)] if len(words) else np.empty(0, np.uint64)
