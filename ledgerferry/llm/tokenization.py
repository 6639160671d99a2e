"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerferry.llm.batches import flat_map_words, text_slices

ID_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 2**26
WORD_RUN_BYTES = 2**13
WORD_SEPARATOR = "\x01"
WHITE_SPACE_PROBE = " It's 42,\tsaid\r\n\nZoë  (twice)\x0b.\x0c. "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document token id.

    Set `by_word` for a tokenizer that splits on whitespace and discards it. Each distinct word is
    then encoded only once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> "Vocabulary":
        """Load the tokenizer file `name` from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)

    def id_bytes(self) -> int:
        """Return the byte width of the largest id. Raise ValueError if `by_word` alters ids."""
        encoder = TextEncoder(self.definition, self.end_id, self.by_word)
        expected_ids = encoder.encode_each(pa.array([WHITE_SPACE_PROBE])).values
        if encoder.encode(pa.array([WHITE_SPACE_PROBE])).values[:-1] != expected_ids:
            raise ValueError(
                "this tokenizer keeps white space, so it cannot encode by word"
            )
        return (max(encoder.greatest_id(), self.end_id, 1).bit_length() + 7) // 8


class TextEncoder:
    """Per-worker tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        self._separator = self._ids(WORD_SEPARATOR)
        self._clear_cache()

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncation and append the end-of-document id."""
        id_lists = (
            flat_map_words(texts, self._cached)
            if self._by_word
            else self.encode_each(texts)
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts.to_pylist()], ID_LIST_TYPE)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _clear_cache(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], ID_LIST_TYPE
        )

    def _cached(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._clear_cache()
        indices = self._places(words)
        misses = words.filter(indices < 0).cast(pa.string())
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_words(misses[span])
            for span in text_slices(misses, WORD_RUN_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(indices)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 for a cache miss. `words` must be distinct."""
        # Hash the input, not the cache: a hash table takes several times the memory of its words.
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words in one tokenizer call, delimited by a separator.

        Fall back to encoding words individually if any word also produces the separator's id.
        """
        ids = self._ids(
            "".join(f"{word} {WORD_SEPARATOR} " for word in words.to_pylist())
        )
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_indices) != len(words):
            return self.encode_each(words)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
