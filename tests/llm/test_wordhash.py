"""Array-wise word hashes against a plain Python split."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm import wordhash

FOLD = {c: c + 32 for c in range(65, 91)}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbZé　 \t\n\x0b\x1f|", max_size=30), max_size=8))
def test_equal_words_have_equal_hashes(texts):
    hashes, at = wordhash.word_hashes(pa.array(texts, pa.string()))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) for t in texts]
    assert np.diff(at).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(hashes.tolist())) == len(set(flat))
    assert len(set(zip(hashes.tolist(), flat))) == len(set(flat))


def test_position_and_window_do_not_matter():
    long = "x" * 1_500_000
    texts = ["lorem " * 400_000 + long, long + " lorem", "lorem"]
    hashes, at = wordhash.word_hashes(pa.array(texts))
    assert at.tolist() == [0, 400_001, 400_003, 400_004]
    assert len(set(hashes.tolist())) == 2


def test_sliced_arrays():
    whole = pa.array(["a b", None, "c a"])
    hashes, at = wordhash.word_hashes(whole.slice(1))
    assert at.tolist() == [0, 0, 2]
    assert hashes[1] == wordhash.word_hashes(whole)[0][0]
