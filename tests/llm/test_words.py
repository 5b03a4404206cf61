import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop_analytics.llm import words
from rooftop_analytics.llm.host_rules import text_signals
from rooftop_analytics.llm.terms import extract_terms, find_terms

TEXTS = st.lists(st.text("abAé漢😀1 \n\x0b\x00\u00a0“-", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for char_class, pattern in (words.NON_SPACE, r"[^\x20\x09-\x0D]+"), (
        words.ALPHANUMERIC,
        r"\w+",
    ):
        tokens = words.split_words(sliced, char_class)
        actual = pa.ListArray.from_arrays(
            tokens.offsets, tokens.vocabulary.take(tokens.ids)
        )
        assert actual.to_pylist() == [re.findall(pattern, text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=60), max_size=5),
    st.sampled_from([1, 2, 5, 40]),
)
def test_ngrams_share_ids_and_hashes_iff_equal(texts, n):
    tokens = words.split_words(
        pa.array([" ".join(text) for text in texts], pa.string())
    )
    _, starts, ends = tokens.windows(n, keep_short=True)
    ngrams = [
        tuple(text[i : i + n])
        for text in texts
        for i in range(max(len(text) - n + 1, 1))
    ]
    for ngram_ids in tokens.number_runs(starts, ends), words.SpanHashes(
        tokens.hashes()
    ).between(starts, ends):
        assert (
            len(set(ngrams))
            == len(set(ngram_ids))
            == len(set(zip(ngrams, ngram_ids, strict=True)))
        )


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * size for size in (10, 3_000_000, 0, 700_000, 700_000)])
    chunks = list(words.iter_chunks(texts))
    assert len(chunks) > 2 and np.concatenate(
        [np.arange(5)[chunk] for chunk in chunks]
    ).tolist() == [0, 1, 2, 3, 4]


def test_terms_are_words_stems_and_repeated_stems():
    texts = pa.array(
        ["Grumbled, grumbled!", "“grumbly” grumbles", "", "grum ungrumble"]
    )
    terms = pa.array(["grum", "grumb*", "grumb**", "grumbles", "absent*", "/M UN/"])
    assert sorted(zip(*find_terms(texts, terms))) == [
        (0, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (3, 0),
        (3, 5),
    ]
    assert sorted(extract_terms(pa.array(["été étés"])).to_pylist()) == [
        "été",
        "été*",
        "été**",
        "étés",
        "étés*",
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF20C3') AS text")
    assert invalid_df.select(text_signals("text")).first()[0][:2] == (2, 3)
