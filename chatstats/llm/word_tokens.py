"""Token ids of many texts by way of their distinct words.

The tokenizer drops white space, so no token spans it and a word has the same
ids wherever it stands. Each distinct word is therefore encoded once, and the
texts' ids are put together from those.
"""

from __future__ import annotations

import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Letters and then marks; the tokenizer always splits between the two.
PLAIN_WORD = re.compile(r"([^\W\d_]+)([.,;:!?|#$%&*]*)")


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file."""
    return Tokenizer.from_str(definition)


class WordEncoder:
    """Keeps the ids of words met before, up to ``max_words``.

    Most words are letters, perhaps with marks behind them. Normalising and
    splitting such a word has a known result, so its letters go straight to
    the tokenizer's merges, once for all spellings that differ in case or marks.
    All other words take the tokenizer's whole way.
    """

    def __init__(self, definition: str, max_words: int = 300_000):
        self.tokenizer = load_tokenizer(definition)
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def word_ids(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            lower = letters.lower()
            # A final sigma and the dotted I have lower cases of their own.
            if letters.isascii() or (
                letters.isalpha()
                and len(lower) == len(letters)
                and "Σ" not in letters
                and unicodedata.is_normalized("NFC", letters)
            ):
                return self.part_ids(lower, True) + self.part_ids(marks, False)
        return self.whole_ids(word)

    def part_ids(self, part: str, is_letters: bool) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if is_letters:
                mapped = part if part.isascii() else self.as_bytes(part)[0][0]
                ids = array("I", [token.id for token in self.merge(mapped)]).tobytes()
            else:
                ids = self.whole_ids(part)
            self.parts[part] = ids
        return ids

    def whole_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.max_words:
            self.known.clear()
        if len(self.parts) > self.max_words:
            self.parts = {"": b""}
        for word in distinct:
            if word not in self.known:
                self.known[word] = self.word_ids(word)
        parts = [self.known[word] for word in distinct]
        vocabulary_ids = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(sizes) - sizes

        codes = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes[codes])
        shifts = starts[codes] - ends + sizes[codes]
        count = int(ends[-1]) if len(ends) else 0
        ids = vocabulary_ids[np.arange(count) + np.repeat(shifts, sizes[codes])]
        word_bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        return ids, np.concatenate([[0], ends])[word_bounds.astype(np.int64)]
