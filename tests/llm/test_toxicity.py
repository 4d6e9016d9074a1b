import random

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import queries
from flowsieve.llm.byte_ngrams import word_ngrams
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import documents, generate_text


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def generate_toxic_text(seed, n_words, suffixes=("ak", "ish", "er")):
    # "Grubble" and its variants are synthetic insults used as test data.
    insults = [
        f"Grubble{suffix}!"
        for suffix in random.Random(seed).choices(suffixes, k=n_words // 50)
    ]
    return " ".join([generate_text(seed, n_words), *insults])


def test_word_ngrams_are_padded_with_zero_bytes():
    row_indices, word_ids, ngram_ids_by_word, ngrams = word_ngrams(
        pa.array(["Abcd, É", None, "abcd"]), order=3
    )
    ngram_bytes = [
        [int(ngrams[i]).to_bytes(3) for i in ngram_ids_by_word[word_id].as_py()]
        for word_id in word_ids
    ]
    assert row_indices.tolist() == [0, 0, 2]
    assert (
        ngram_bytes[0] == ngram_bytes[2] == [b"\0\0a", b"\0ab", b"abc", b"bcd", b"cd\0"]
    )
    assert ngram_bytes[1] == [b"\0\0\xc3", b"\0\xc3\xa9", b"\xc3\xa9\0"]
