"""Document quality rules, and rejection of hosts whose documents mostly fail them.

Raw failure rates are unreliable for hosts with few documents, so each host's rate is shrunk
towards the corpus rate using a beta prior estimated from all hosts (empirical Bayes).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    least,
    size,
    sqrt,
    when,
)

from rooftop_analytics.llm.rows import unnest_columns, nest_columns
from rooftop_analytics.llm.words import (
    NON_SPACE,
    Words,
    distinct_pairs,
    map_texts,
    split_words,
    struct_array,
    segment_sums,
    utf8_bytes,
)
from rooftop_analytics.operators.joins import lookup_join, sparse_lookup_join
from rooftop_analytics.workspace import checkpoint, materialize_to_parquet

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each rule is an SQL predicate on the signals that is true when a document fails the rule.
RULES = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, equivalent to ``strength`` pseudo-documents failing at rate ``mean``."""

    mean: float
    strength: float


def text_signals(text: str) -> Column:
    """Return a struct of quality signals over the full text. Words are separated by ASCII whitespace.

    - ``n_words``: word count; ``word_chars``: total code points in those words.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any five-word window that occurs more than once.
    """
    return map_texts(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS), text
    )


def evaluate_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's ``columns`` (all by default) with its ``SIGNALS`` and rule results.

    ``failed_rules`` lists the rules that the document fails, and ``host_failure_rate`` and ``host_rejected``
    come from ``evaluate_hosts``. ``kept`` is true if no rule fails and the host is not rejected.

    A null or empty text has no words and so is too short. A row with a null host is evaluated on the
    rules alone and gets a null rate. Duplicate rows are all counted and returned, a value exactly at a
    threshold passes, and empty input returns no rows. Result columns replace input columns of the same name.
    """
    rule_results = materialize_to_parquet(
        _apply_rules(docs, text, host, rules, columns)
    )
    host_results = evaluate_hosts(rule_results, max_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    evaluated_docs = (
        lookup_join(rule_results, host_results, ["host"])
        .withColumn("host_rejected", expr("host_rejected IS TRUE"))
        .withColumn("kept", expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )
    return unnest_columns(
        evaluated_docs,
        *SIGNALS,
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
        "kept",
    )


def drop_rejected(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, preserving the input schema.

    Only rejected hosts are joined back, so the number of accepted hosts never causes a shuffle of the texts.
    """
    passes_rules = size("failed_rules") == 0
    rule_results = _apply_rules(docs, text, host, rules)
    rule_results = materialize_to_parquet(
        rule_results.select(
            when(passes_rules, col("row")).alias("row"), "host", "failed_rules"
        )
    )
    rejected_hosts = (
        evaluate_hosts(rule_results, max_failure_rate)
        .filter("host_rejected")
        .select("host")
    )
    return unnest_columns(
        sparse_lookup_join(
            rule_results.filter(passes_rules), rejected_hosts, ["host"], "anti"
        )
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate per-document ``failed_rules`` into one row per non-null ``host``.

    ``host_failure_rate`` is the posterior mean. A host is rejected if that is more than two
    posterior standard deviations above ``max_failure_rate``. Its raw rate must also exceed the
    threshold, so that a high corpus-wide failure rate cannot cause a good host to be rejected.
    """
    host_counts = checkpoint(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior = fit_beta_prior(host_counts)
    posterior_strength = col("n_docs") + prior.strength
    rate = (col("n_failed") + prior.mean * prior.strength) / posterior_strength
    lower_bound = least(
        rate - 2 * sqrt(rate * (1 - rate) / (posterior_strength + 1)),
        col("n_failed") / col("n_docs"),
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": lower_bound > max_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``n_failed`` and ``n_docs`` by the method of moments (Kleinman, 1973).

    Greater overdispersion gives a weaker prior. Its strength is clamped between one document
    and the corpus size.
    """
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = host_counts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 1.0)
    mean = n_failed / n_docs
    denominator = n_docs - squared_sizes / n_docs - (n_hosts - 1)
    if n_failed in (0, n_docs) or n_hosts in (1, n_docs):
        return BetaPrior(mean, 1.0)
    correlation = (
        (squared_rates - n_docs * mean**2) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / denominator
    return BetaPrior(mean, max(1 / max(correlation, 1 / (n_docs + 1)) - 1, 1.0))


def _apply_rules(
    docs: DataFrame,
    text: str,
    host: str,
    rules: Mapping[str, str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``host``, ``SIGNALS`` and ``failed_rules``."""
    failures = array_compact(
        array(*(when(expr(predicate), name) for name, predicate in rules.items()))
    )
    return (
        nest_columns(
            docs, columns, host=col(host).cast("string"), signals=text_signals(text)
        )
        .select("row", "host", "signals.*")
        .withColumn("failed_rules", failures.cast("array<string>"))
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, byte_offsets = utf8_bytes(texts)
    is_symbol = np.frombuffer(
        data.tobytes().translate(bytes(byte in _SYMBOLS for byte in range(256))), bool
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(is_symbol), byte_offsets)),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=segment_sums(_in_repeated_window(words), words.offsets),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = np.asarray(pc.match_substring_regex(lines.flatten(), NON_SPACE))
    text_idx = pc.list_parent_indices(lines).to_numpy()[has_word]
    distinct_line_text_idx, _ = distinct_pairs(
        text_idx, lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct_line_text_idx, minlength=len(texts)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    text_idx, starts, ends = words.windows(_WINDOW_WORDS)
    ngram_ids = words.number_runs(starts, ends, within=text_idx)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
