"""Test batched word tokenization and hashing."""

import re
import unicodedata
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyweave.llm import words as w
from tests.llm.corpus import lowercase_ascii, split

TEXTS = st.lists(
    st.text(st.sampled_from("aB9 \t\n\x00.é́日—🙂"), max_size=12), min_size=1
)


def as_lists(tokenized: w.TokenizedTexts) -> list[list[str]]:
    tokens = [
        token.decode()
        for token in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@settings(deadline=None)
@given(TEXTS)
def test_all_tokenization_modes_match_reference(texts):
    array = pa.array(["sliced off", *texts])[1:]
    assert as_lists(w.split_words(array)) == [split(text) for text in texts]
    assert as_lists(w.split_words(array, w.not_ascii_punctuation, fold_ascii=True)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        for text in texts
    ]
    runs = (
        groupby(text, lambda char: unicodedata.category(char)[0] in "LM")
        for text in texts
    )
    assert as_lists(w.split_words(array, w.letters)) == [
        ["".join(run) for is_word, run in text_runs if is_word] for text_runs in runs
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 40))
def test_hashes_match_if_and_only_if_windows_are_equal(values, width):
    hashes = w.window_hashes(np.array(values, np.uint64), width).tolist()
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_batches_cover_all_items_and_exceed_budget_by_at_most_one_item():
    sizes = np.array([0, 3, 9, 1, 1, 40, 0, 2])
    batches = w.slice_by_budget(sizes, 10)
    assert (
        np.concatenate([sizes[batch] for batch in batches]).tolist() == sizes.tolist()
    )
    assert all(sizes[batch][:-1].sum() <= 10 for batch in batches)
    assert w.slice_by_budget(sizes[:0], 10) == []
