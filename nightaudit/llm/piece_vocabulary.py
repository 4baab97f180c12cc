"""SentencePiece vocabulary as plain data, with pre-tokenization and decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from nightaudit.llm.words import ID_LIST_TYPE, DictionaryEncodedWords, sizes_to_offsets

# The character SentencePiece uses to represent a space within pieces.
_SPACE_MARKER = "▁"
# Merge keys sort by rank, then start, then length. The lowest bits are left for dependent merges.
RANK_STEP = 1 << 40
START_STEP = 1 << 20
LENGTH_STEP = 1 << 10


class Vocabulary:
    """A SentencePiece model with byte fallback and no normalization beyond a leading space."""

    _PROBE = " ﬁ  Ａ\n\U0010fffd "

    def __init__(self, model: bytes) -> None:
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        probe_ids = processor.encode(self._PROBE)
        pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARKER, " ")
            for i in range(len(processor))
        ]
        self.first_byte_id = processor.piece_to_id("<0x00>")
        self._scored, surfaces = {}, []
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([piece_id - self.first_byte_id]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._scored[piece] = piece_id, processor.get_score(piece_id)
        if (
            b"".join(surfaces[piece_id] for piece_id in probe_ids)
            != f" {self._PROBE}".encode()
        ):
            raise ValueError(
                "the model must have byte fallback, and must not normalize text"
            )
        self._surfaces = pa.array(surfaces, pa.binary())
        self.longest_piece = max(map(len, self._scored))

        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._scored)
            for pair in zip(piece, piece[1:])
        }
        self._can_cut[tuple(zip(*byte_pairs))] = False

    def piece_table(self) -> pa.Table:
        """Return a table of each ``piece`` with its ``id``, ``score`` and ``merges`` (merge keys)."""
        ids, scores = zip(*self._scored.values())
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        piece_ranks = dict(zip(self._scored, ranks))
        merges = pa.array(
            [_get_merge_keys(piece, piece_ranks) for piece in piece_ranks],
            pa.list_(pa.int64()),
        )
        ids = pa.array(ids, pa.int32())
        return pa.table(
            {"piece": list(piece_ranks), "id": ids, "score": scores, "merges": merges}
        )

    def split(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts into words at character boundaries whose byte pair occurs in no piece."""
        texts = pc.replace_substring(texts.fill_null(""), _SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_starts[-1])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._can_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        return DictionaryEncodedWords(words, np.searchsorted(starts, text_starts))

    def encode_directly(self, words: pa.Array) -> pa.ListArray:
        """Encode words to token ids using the SentencePiece processor."""
        # This noncharacter occurs in no piece, so the word cannot merge with the leading space.
        sentinel = "\U0010ffff"
        prefix_length = len(self._library.encode(sentinel))
        ids = [
            self._library.encode(sentinel + word)[prefix_length:]
            for word in words.to_pylist()
        ]
        return pa.array(ids, ID_LIST_TYPE)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text.

        Null lists stay null, null and out-of-range ids are skipped, and invalid UTF-8 is replaced
        with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(self._surfaces))
        pieces = self._surfaces.take(pa.array(flat_ids, mask=is_invalid))
        offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        piece_lists = pa.ListArray.from_arrays(
            offsets, pieces.fill_null(b""), mask=ids.is_null()
        )
        texts = [
            None if raw is None else raw.decode(errors="replace").removeprefix(" ")
            for raw in pc.binary_join(piece_lists, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def _get_merge_keys(piece: str, piece_ranks: dict[str, int]) -> list[int] | None:
    """Return the ascending keys of the BPE merges that build ``piece``, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    keys = [0]
    while len(boundaries) > 2:
        candidates = [
            (
                piece_ranks[merged] * RANK_STEP
                + start * START_STEP
                + len(merged) * LENGTH_STEP,
                middle,
            )
            for start, middle, stop in zip(boundaries, boundaries[1:], boundaries[2:])
            if (merged := piece[start:stop]) in piece_ranks
        ]
        if not candidates:
            return None
        key, middle = min(candidates)
        # A merge with higher priority than its prerequisite is applied immediately after it.
        keys.append(max(key, keys[-1] + 1))
        boundaries.remove(middle)
    return keys[1:]
