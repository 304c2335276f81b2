import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.tables import text_slices
from holdfast.llm.words import Texts
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("ab\0é面 \n\t\x0b\x1c\u00a0", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_words_and_hashes_match_only_for_equal_words(texts):
    batch = Texts(pa.array(["cut off", *texts], pa.string())[1:])
    words = batch.words()
    decoded = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [decoded[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        words_of(text) for text in texts
    ]
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes)))
    )


def test_windows_respect_text_boundaries_and_word_order():
    text_indices, starts, hashes = (
        Texts(pa.array(["a b a b", "a", "b a"])).words().windows(2)
    )
    assert (text_indices.tolist(), starts.tolist()) == ([0, 0, 0, 2], [0, 1, 2, 5])
    assert (
        np.equal.outer(hashes, hashes[:2]).tolist()
        == [[True, False], [False, True]] * 2
    )


def test_text_slices_do_not_split_rows():
    batch = pa.RecordBatch.from_pydict(
        {"text": ["aaaa", None, "bbbb", "c" * 50, "", "d"]}
    )
    slices = [rows["text"].to_pylist() for rows in text_slices(batch, 8)]
    assert slices == [["aaaa", None, "bbbb"], ["c" * 50], ["", "d"]]
    assert not list(text_slices(batch[:0]))
