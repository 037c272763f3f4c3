"""Tokenizer file lookup and word-by-word encoding of texts into token IDs."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.arrays import concat_ranges
from tillwatch.llm.texts import Spans, Texts

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each worker's cache of words and token IDs takes 48 MB, regardless of word count or length.
_N_SLOTS, _SLOT_BYTES = 1 << 20, 48

_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's one  probe,\n\tof 12 words."

# Delimits the words encoded in a single tokenizer call. Chosen because it rarely occurs in real text.
_SEPARATOR = b" \x01 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """A ``tokenizers`` wrapper that encodes each word independently, so workers can cache recent words' token IDs.

    A text's token IDs must equal the concatenated IDs of its words. This holds for tokenizers that drop whitespace and
    split on punctuation; others are rejected. The file is loaded on the driver and serialized with the tasks, so
    executors need no local copy.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._encode(_SEPARATOR)
        self._known = _WordCache()
        probe_ids, _ = self(Texts.from_arrow(pa.array([_PROBE_TEXT])))
        if not np.array_equal(probe_ids, self._encode(_PROBE_TEXT.encode())):
            raise ValueError(f"{path} cannot be applied word by word.")

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets at which each text's IDs start."""
        word_spans = _split_words_and_punctuation(texts)
        word_indices, distinct_words = texts.cut(
            word_spans.starts, word_spans.stops
        ).numbered()
        cached_ids = self._known.ids_of(distinct_words)
        is_cache_miss = cached_ids.is_null()
        uncached_words = distinct_words.to_arrow().filter(is_cache_miss)
        words_to_encode = uncached_words.to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            encoded += self._encode_each(
                words_to_encode[start : start + _WORDS_PER_CALL]
            )
        new_ids = pa.array(encoded, pa.large_binary())
        self._known.add(Texts.from_arrow(uncached_words), Texts.from_arrow(new_ids))
        packed = Texts.from_arrow(
            pc.replace_with_mask(cached_ids, is_cache_miss, new_ids).take(word_indices)
        )
        return (
            packed.data.view(ID_TYPE),
            packed.offsets[word_spans.offsets] // ID_TYPE.itemsize,
        )

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token IDs, using one tokenizer call unless the separator ID is ambiguous."""
        ids = self._encode(_SEPARATOR.join(words) + _SEPARATOR)
        stops = np.flatnonzero(np.isin(ids, self._separator_ids)) * ID_TYPE.itemsize
        if len(self._separator_ids) != 1 or len(stops) != len(words):
            return [self._encode(word).tobytes() for word in words]
        starts = [0, *(stops + ID_TYPE.itemsize).tolist()]
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in zip(starts, stops.tolist())]

    def _encode(self, text: bytes) -> np.ndarray:
        # Each task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _WordCache:
    """A fixed-size, direct-mapped cache of words and their packed token IDs.

    A word's hash determines its slot, and a collision evicts the previous entry. Each slot stores both lengths, the
    word and its IDs. Words that do not fit in a slot are re-encoded in every batch.
    """

    def __init__(self) -> None:
        self._table = Texts(
            np.zeros(_N_SLOTS * _SLOT_BYTES, np.uint8),
            np.array([0, _N_SLOTS * _SLOT_BYTES]),
        )

    def __reduce__(self) -> tuple:
        """Pickle as an empty cache so the contents are not sent to workers."""
        return type(self), ()

    def ids_of(self, words: Texts) -> pa.LargeBinaryArray:
        """Look up each word's packed token IDs, returning null on a cache miss."""
        table = self._table
        slot_offsets = self._slots(words)
        word_stops = slot_offsets + 2 + table.data[slot_offsets]
        is_hit = pc.equal(
            table.cut(slot_offsets + 2, word_stops).to_arrow(), words.to_arrow()
        )
        return pc.if_else(
            is_hit,
            table.cut(word_stops, word_stops + table.data[slot_offsets + 1]).to_arrow(),
            None,
        )

    def add(self, words: Texts, ids: Texts) -> None:
        """Cache the entries that fit in a slot, keeping the first when several map to the same slot."""
        (cacheable,) = (
            2 + np.diff(words.offsets) + np.diff(ids.offsets) <= _SLOT_BYTES
        ).nonzero()
        slot_offsets, first_indices = np.unique(
            self._slots(words)[cacheable], return_index=True
        )
        selected = cacheable[first_indices]
        cursor = slot_offsets + 2
        for i, part in enumerate((words, ids)):
            lengths = np.diff(part.offsets)[selected]
            self._table.data[slot_offsets + i] = lengths
            self._table.data[concat_ranges(cursor, lengths)] = part.data[
                concat_ranges(part.offsets[selected], lengths)
            ]
            cursor = cursor + lengths

    @staticmethod
    def _slots(words: Texts) -> np.ndarray:
        hashes = words.hashes(
            Spans(words.offsets[:-1], words.offsets[1:], np.arange(len(words) + 1))
        )
        return (hashes % np.uint64(_N_SLOTS)).view(np.int64) * _SLOT_BYTES


def _split_words_and_punctuation(texts: Texts) -> Spans:
    """Return word spans, splitting off a trailing full stop or comma that follows a lowercase ASCII letter.

    This greatly reduces the number of distinct words.
    """
    starts, stops, _ = texts.words()
    last = texts.data[stops - 1]
    previous = texts.data[np.maximum(stops - 2, starts)]
    (to_split,) = (
        ((last == ord(".")) | (last == ord(","))) & (previous - np.uint8(ord("a")) < 26)
    ).nonzero()
    starts = np.insert(starts, to_split + 1, stops[to_split] - 1)
    stops = np.insert(stops, to_split, stops[to_split] - 1)
    return Spans(starts, stops, np.searchsorted(starts, texts.offsets))
