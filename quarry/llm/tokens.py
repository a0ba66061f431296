"""Token ids of many texts, from the file of a public tokenizer."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space in front of a word belongs to it, and byte-level tokenizers always begin a new piece there.
_BEFORE_WORD = re.compile(r" (?=\S)")
#: In texts without this, every space stands in front of a word.
_OTHER_SPACE = r" (?:[\s\p{Z}\x0b\x1c-\x1f\x{85}]|\z)"

#: Stands before what has no space in front of it, like the first word of a text; no other word begins with it.
_NO_SPACE = "\n"
#: Where a word ends at a mark, which byte-level tokenizers never join to it.
_WORD_END = r"([A-Za-z])([,.;:!?])"
#: What byte-level tokenizers turn a space into.
_SPACE = "Ġ"


class CachedTokenizer:
    """Encodes every distinct word once, by a byte-level BPE tokenizer.

    Such a tokenizer never merges across the space in front of a word, so a word
    has the same ids wherever it stands.  No special tokens are added.
    """

    def __init__(self, tokenizer_json: str, cache_chars: int = 1 << 23):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache_chars = cache_chars
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._chars = 0
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null has none."""
        if not len(texts):
            return []
        if self._chars > self._cache_chars:
            self._forget()
        marked = pc.binary_join_element_wise(_NO_SPACE, pc.fill_null(texts, ""), "")
        if pc.any(pc.match_substring_regex(marked, _OTHER_SPACE)).as_py():
            split = pa.array([_BEFORE_WORD.split(text) for text in marked.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.split_pattern(pc.replace_substring_regex(marked, _WORD_END, rf"\1 {_NO_SPACE}\2"), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct if word not in self._places])
        places = np.array([self._places[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        lengths = self._ends[places + 1] - self._ends[places]
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._ends[places + 1] - ends, lengths)]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        return np.split(ids, ends[last_words][:-1])

    def _learn(self, new: list[str]) -> None:
        words = [word[1:] if word[0] == _NO_SPACE else " " + word for word in new]
        # Letters of one alphabet are a single piece, which the model takes as it is.
        single = [word.isascii() and word.lstrip(" ").isalpha() for word in words]
        others = [word for word, one in zip(words, single) if not one]
        encoded = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self._tokenizer.model.tokenize
        ids = [
            [t.id for t in tokenize(word.replace(" ", _SPACE))] if one else next(encoded).ids
            for word, one in zip(words, single)
        ]
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        self._chars += sum(map(len, new))
        self._ids = np.concatenate([self._ids, np.array([i for own in ids for i in own], np.uint32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(own) for own in ids], dtype=np.int64)])


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a Python worker, which keeps the words that it has seen."""
    return CachedTokenizer(tokenizer_json)
