"""Encode full texts as token ids within Spark tasks."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from indicator_mart.llm.batches import as_lists, encode_words

# Word cache limit. Above it, the newer half, which holds the rarer words, is evicted. Token ids are unaffected.
REMEMBERED_WORDS = 1_500_000
_TEXTS_PER_CALL = 64
_WORDS_PER_LINE = 32
# The DEL control character, which rarely appears in text.
_WORD_SEPARATOR = "\x7f"


class TextEncoder:
    """Wraps a ``tokenizers`` definition with special tokens, truncation and padding disabled.

    With ``by_word``, each distinct word is encoded once and its ids are cached. This is many times faster,
    and produces the same ids for any tokenizer that drops whitespace and never lets a token span it.
    """

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._mark_ids = self._tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_each(texts)
        vocabulary, word_ids, text_indices = encode_words(texts)
        ids = self._recall(vocabulary.cast(pa.large_string())).take(word_ids)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(text_indices, range(len(texts) + 1))),
            ids.values,
        )

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word in ``vocabulary``, tokenizing only the cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encode_in_lines(new_words)
        all_ids = pa.concat_arrays(
            [*self._ids.filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, batching words into lines with a separator after each.

        Batching amortizes the overhead, which is half the cost of encoding a single word. Falls back to
        encoding words individually unless the output has exactly one separator token per word.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(word_list), _WORDS_PER_LINE)
        lines = [
            f" {_WORD_SEPARATOR} ".join(
                [*word_list[start : start + _WORDS_PER_LINE], ""]
            )
            for start in starts
        ]
        ids = self._encode_each(pa.array(lines, pa.large_string())).flatten().to_numpy()
        is_separator = np.isin(ids, self._mark_ids)
        if np.count_nonzero(is_separator) != len(words):
            return self._encode_each(words)
        return as_lists(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], self._ids.type)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            parts.append(
                as_lists(
                    np.fromiter(chain.from_iterable(ids), "<u4"),
                    np.fromiter(map(len, ids), np.int64),
                )
            )
        return pa.concat_arrays(parts)
