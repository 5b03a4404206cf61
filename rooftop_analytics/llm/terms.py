"""Term extraction and matching.

A term is a lower-case word (``idiot``), a stem that prefixes any word (``idiot*``), a stem that prefixes at
least two distinct words in the text (``idiot**``), or an RE2 pattern between slashes (``/shut +up/``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftop_analytics.llm.words import LETTERS, distinct_pairs, split_words

STEM_LENGTHS = range(3, 9)


def extract_terms(texts: pa.Array) -> pa.Array:
    """Return every word and stem term, once for each text that contains it."""
    _, form_idx, n_words, forms = _count_forms(texts, None)
    repeated_stems = pc.binary_replace_slice(
        forms.take(form_idx[n_words > 1]), 2**31, 2**31, "*"
    )
    return pa.concat_arrays([forms.take(form_idx), repeated_stems])


def find_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and term indices of every matching (text, term) pair. ``terms`` must be distinct."""
    forms = pc.replace_substring(terms, "**", "*").dictionary_encode()
    form_to_term = np.full((2, len(forms.dictionary)), -1)
    form_to_term[
        np.asarray(pc.ends_with(terms, "**")).astype(int), forms.indices.to_numpy()
    ] = np.arange(len(terms))
    text_idx, form_idx, n_words, _ = _count_forms(texts, forms.dictionary)
    matches = np.where(n_words > [[0], [1]], form_to_term[:, form_idx], -1)
    text_idx = np.broadcast_to(text_idx, matches.shape)[matches >= 0]
    term_idx = matches[matches >= 0]
    for pattern_idx in np.flatnonzero(pc.starts_with(terms, "/")).tolist():
        matched_rows = np.flatnonzero(
            pc.match_substring_regex(
                texts, terms[pattern_idx].as_py()[1:-1], ignore_case=True
            )
        )
        text_idx = np.append(text_idx, matched_rows)
        term_idx = np.append(term_idx, np.full(len(matched_rows), pattern_idx))
    return text_idx, term_idx


def _count_forms(
    texts: pa.Array, target_forms: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count the distinct words in each text that match each form (word or stem).

    Counts ``target_forms``, or all forms if None. Returns text indices, form indices, counts and the forms.
    """
    words = split_words(texts, LETTERS).lowercased()
    has_form = (
        pc.utf8_length(words.vocabulary).to_numpy()
        >= np.array([0, *STEM_LENGTHS])[:, None]
    )
    stems = (
        pc.utf8_replace_slice(words.vocabulary.filter(is_long_enough), n, 2**31, "*")
        for n, is_long_enough in zip(STEM_LENGTHS, has_form[1:])
    )
    forms = pa.concat_arrays([words.vocabulary, *stems])
    target_forms = (
        forms.unique() if target_forms is None else target_forms.cast(forms.type)
    )

    word_to_forms = np.full(has_form.shape, -1, np.int32)
    word_to_forms[has_form] = pc.index_in(forms, target_forms).fill_null(-1).to_numpy()
    is_relevant = (word_to_forms >= 0).any(axis=0)[words.ids]
    text_idx, word_idx = distinct_pairs(
        words.text_of_word()[is_relevant], words.ids[is_relevant]
    )
    form_idx = word_to_forms[:, word_idx]
    pairs, n_words = np.unique(
        (text_idx << 32 | form_idx)[form_idx >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, n_words, target_forms
