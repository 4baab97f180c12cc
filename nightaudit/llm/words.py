"""Dictionary-encode batches of texts so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ID_LIST_TYPE = pa.list_(pa.int32())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class DictionaryEncodedWords:
    """A batch of texts, where text ``i`` has words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    def __init__(self, words: pa.Array, bounds: np.ndarray) -> None:
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = bounds
        self.counts = np.diff(bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace. Null texts are treated as empty."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values if is_nonempty.all() else parts.values.filter(is_nonempty)
        return cls(words, sizes_to_offsets(is_nonempty)[parts.offsets.to_numpy()])

    def __len__(self) -> int:
        return len(self.counts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self)), self.counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def joined(self, ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token ids from the ids of the distinct words."""
        ids_per_word = ids.take(self.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(self.bounds), ids_per_word.values
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of words covered by a ``width``-gram that repeats within the same text."""
        text_indices = self.text_numbers()
        ngram_hashes = window_hashes(
            mix64(((text_indices + 1) << 32 | self.codes).astype(np.uint64)), width
        )
        starts = np.flatnonzero(
            text_indices[: len(ngram_hashes)] == text_indices[width - 1 :]
        )
        starts = starts[np.argsort(ngram_hashes[starts])]
        duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[starts]) == 0)
        duplicate_starts = starts[
            np.concatenate([duplicate_indices, duplicate_indices + 1])
        ]
        is_covered = np.zeros(len(text_indices), bool)
        for offset in range(width):
            is_covered[duplicate_starts + offset] = True
        return is_covered


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for offset in range(1, width):
        windows = (windows ^ (windows >> 29)) * 0x9E3779B97F4A7C15 + hashes[
            offset : offset + count
        ]
    return windows


class Lexicon:
    """A lookup table from word hashes to token ids."""

    def __init__(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._ids = pa.array([], ID_LIST_TYPE)

    @property
    def nbytes(self) -> int:
        return self._hashes.nbytes + self._rows.nbytes + self._ids.nbytes

    def add(self, hashes: np.ndarray, ids: pa.ListArray) -> Lexicon:
        order = np.argsort(hashes)
        indices = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, indices, hashes[order])
        self._rows = np.insert(self._rows, indices, len(self._ids) + order)
        self._ids = pa.concat_arrays([self._ids, ids.cast(ID_LIST_TYPE)])
        return self

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index for each word hash, or -1 if it is missing."""
        rows = np.full(len(hashes), -1)
        if len(self._hashes):
            # Searching in sorted order is several times faster due to CPU cache locality.
            order = np.argsort(hashes)
            indices = np.searchsorted(self._hashes, hashes[order]) % len(self._hashes)
            rows[order] = np.where(
                self._hashes[indices] == hashes[order], self._rows[indices], -1
            )
        return rows

    def ids(
        self,
        hashes: np.ndarray,
        fallback: Callable[[np.ndarray], pa.ListArray] | None = None,
    ) -> pa.ListArray:
        """Look up each word's token ids. ``fallback`` maps the indices of missing words to ids."""
        rows = self.find(hashes)
        found = rows >= 0
        if found.all():
            return self._ids.take(rows)
        if fallback is None:
            raise KeyError("the lexicon lacks some of the words")
        all_ids = pa.concat_arrays(
            [self._ids.take(rows[found]), fallback(np.flatnonzero(~found))]
        )
        return all_ids.take(
            np.where(found, np.cumsum(found), found.sum() + np.cumsum(~found)) - 1
        )


class WordCache:
    """A cache of per-word tokenizer output that is cleared when it exceeds ``max_bytes``."""

    _WORDS_PER_CALL = 8192

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], max_bytes: int = 56 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._lexicon = Lexicon()

    def ids(self, words: pa.Array, hashes: np.ndarray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses."""
        if self._lexicon.nbytes > self._max_bytes:
            self._lexicon = Lexicon()

        def encode_and_cache(indices: np.ndarray) -> pa.ListArray:
            index_batches = np.array_split(
                indices, -(-len(indices) // self._WORDS_PER_CALL)
            )
            word_batches = (
                words.take(batch).to_numpy(zero_copy_only=False).tolist()
                for batch in index_batches
            )
            ids = pa.concat_arrays(
                [pa.array(self._encode(batch), ID_LIST_TYPE) for batch in word_batches]
            )
            self._lexicon.add(hashes[indices], ids)
            return ids

        return self._lexicon.ids(hashes, encode_and_cache)
