"""Token ids from the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowsieve.llm.batches import byte_lengths, concat_lists, offsets, split_words

MEMO_BYTES = 64 << 20

# New words are encoded many at a time, with this word between them, which halves the cost of each.
_WORDS_PER_CALL = 512
_SEPARATOR = "~"

# Texts with every kind of ASCII white space, next to letters, digits and marks.
_SPACING_PROBES = [
    "a b",
    " The  cat\tsat,\n\non 12 mats .\r\n",
    "x\x0by\x0c(z) 's é ́ ",
]

# A *simple* word is a run of these letters in either case, and then perhaps a run of these marks.
_LOWER_CASE = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LETTERS = _LOWER_CASE + _LOWER_CASE.upper()
_MARKS = '.,;:!?")*#$%&'

# The steps of a CLIP-style tokenizer. They hand a simple word to the model as its two runs, in lower case.
_CASE_FOLDING_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def _supports_simple_word_folding(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer has just the ``_FOLDING_STEPS``, and no added token that a simple word could hold."""
    parts = json.loads(tokenizer.to_str())
    has_steps = all(parts[name] == step for name, step in _CASE_FOLDING_STEPS.items())
    return has_steps and all(
        not token["normalized"] and set(token["content"]) - set(_LETTERS + _MARKS)
        for token in parts["added_tokens"]
    )


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    If the tokenizer drops white space and so encodes each word on its own, the ids of the words seen so far are
    kept, up to ``MEMO_BYTES``, and the library sees only new words. That gives the same ids several times faster.
    If it also ignores case and splits off marks, ``Word``, ``word,`` and ``word.`` share one entry, which comes
    straight from the library's model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.string()), self._by_library([])
        separator_ids = self._ids_of(_SEPARATOR)
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._folds = _supports_simple_word_folding(self._tokenizer)
        self._is_word_wise = self._by_word(
            pa.array(_SPACING_PROBES)
        ) == self._by_library(_SPACING_PROBES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for null."""
        return (
            self._by_word(texts)
            if self._is_word_wise
            else self._by_library(texts.fill_null("").to_pylist())
        )

    def _ids_of(self, text: str) -> list[int]:
        # One text per call keeps the library's own threads from competing with other tasks.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _by_library(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts), pa.list_(pa.uint32()))

    def _in_one_call(self, words: Sequence[str]) -> pa.ListArray:
        """The ids of each word. If the words hold the separator themselves, they are encoded one by one."""
        ids = np.array(self._ids_of(f" {_SEPARATOR} ".join(words)), np.uint32)
        separators = np.flatnonzero(ids == self._separator_id)
        if len(separators) != len(words) - 1:
            return self._by_library(words)
        sizes = np.diff(separators, prepend=-1, append=len(ids)) - 1
        return pa.ListArray.from_arrays(offsets(sizes), np.delete(ids, separators))

    def _by_model(self, runs: Sequence[str]) -> pa.ListArray:
        """The ids of runs of lower-case letters or of marks, which only need spelling in the model's alphabet."""
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        spelling = {
            ord(character): spell(character)[0][0] for character in _LOWER_CASE + _MARKS
        }
        ids = (
            [
                token.id
                for token in tokenize(run if run.isascii() else run.translate(spelling))
            ]
            for run in runs
        )
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, row = split_words(texts)
        words = words.dictionary_encode()
        ids = (self._recall_folded if self._folds else self._recall)(
            words.dictionary
        ).take(words.indices)
        return concat_lists(ids, np.searchsorted(row, np.arange(len(texts) + 1)))

    def _recall_folded(self, distinct: pa.Array) -> pa.ListArray:
        """Like ``_recall``, with the letters and the marks of a simple word looked up apart."""
        is_simple = pc.match_substring_regex(distinct, f"^[{_LETTERS}]+[{_MARKS}]*$")
        stems = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(distinct, _MARKS)), distinct
        )
        has_marks = pc.and_(
            is_simple, pc.match_substring_regex(distinct, f"[{_MARKS}]$")
        ).to_numpy(False)
        pieces = pa.concat_arrays(
            [stems, pc.utf8_ltrim(distinct.filter(has_marks), _LETTERS)]
        ).dictionary_encode()
        of_stems, of_marks = np.split(pieces.indices.to_numpy(), [len(stems)])
        in_order = np.insert(of_stems, np.flatnonzero(has_marks) + 1, of_marks)
        return concat_lists(
            self._recall(pieces.dictionary).take(in_order), offsets(1 + has_marks)
        )

    def _recall(self, distinct: pa.Array) -> pa.ListArray:
        """The ids of distinct words, from the memo where it has them."""
        wanted_as = pc.index_in(self._words, distinct)
        place = np.full(len(distinct), -1)
        place[wanted_as.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted_as.is_valid()
        ).to_numpy()
        new = np.flatnonzero(place < 0)
        is_run = pc.match_substring_regex(
            distinct.take(new), f"^([{_LOWER_CASE}]+|[{_MARKS}]+)$"
        ).to_numpy(False)
        runs = new[is_run & self._folds]
        others = new[~(is_run & self._folds)]
        new = np.append(runs, others)
        place[new] = len(self._words) + np.arange(len(new))
        of_runs = [self._by_model(distinct.take(runs).to_pylist())] if len(runs) else []
        of_others = map(
            self._in_one_call,
            batched(distinct.take(others).to_pylist(), _WORDS_PER_CALL),
        )
        ids = pa.concat_arrays([self._ids, *of_runs, *of_others])
        if self._words.nbytes + self._ids.nbytes < MEMO_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, distinct.take(new)]),
                ids,
            )
        return ids.take(place)
