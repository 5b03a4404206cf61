"""URL filtering with allow and block rules, implemented as a sort-merge range join.

The join key is the host with its labels reversed, followed by the path: ``com.example#/en/``. In key
order, each rule covers one interval starting at its own key, and any two intervals are either nested or
disjoint. URLs and rules are sorted together, and a sweep maintains a stack of the rules whose intervals
are open. Rules also cover subdomains, so each URL is looked up under its host and every parent domain.

Neither side is broadcast, so the rule table can be as large as the URL table. Sorting on the full key
spreads a skewed host with many URLs or rules across tasks.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from rooftop_analytics.llm.rows import sanitise_text, unnest_columns, nest_columns
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
)

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCHES_SCHEMA = "host string, path string, depth int, rule string, verdict string"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased.
    The path follows it up to ``?`` or ``#``. ``rules`` has the columns ``host``, ``path`` and ``verdict``.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    ``host + path`` takes precedence, then the host with more labels, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. ``bare_hosts`` strips user info, ports and trailing
    dots, which could be used to bypass a rule.

    A URL that is null or lacks ``://`` gets an empty host and path. A null rule path is treated as empty,
    and a rule without a host or a valid verdict raises an error. Duplicate rows are preserved, empty
    input returns no rows, and result columns replace input columns with the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    host, path = (
        regexp_extract(sanitise_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    parsed = nest_columns(pages, host=_ascii_lower(host), path=path)
    best_matches = (
        _range_join(
            parsed.select("host", "path").distinct(), _build_rule_intervals(rules)
        )
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "depth", "verdict", "rule")).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    with_verdicts = lookup_join(parsed, best_matches, ["host", "path"]).fillna(
        default, "verdict"
    )
    return unnest_columns(with_verdicts, "host", "path", "rule", "verdict")


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _range_key(depth: Column) -> Column:
    """Build the join key from the last ``depth`` labels of ``host``, reversed, followed by ``path``."""
    labels = F.slice(reverse(split("host", r"\.")), 1, depth)
    return concat(array_join(labels, "."), lit("#"), "path").alias("key")


def _host_depth() -> Column:
    return size(split("host", r"\."))


def _build_rule_intervals(rules: DataFrame) -> CheckpointResult:
    """Validate and deduplicate the rules, adding the ``key`` at which each rule's interval starts."""
    is_valid = col("host").rlike(r"\A[^/?#]+\z") & coalesce(
        col("verdict").isin(*VERDICTS), lit(False)
    )
    intervals = checkpoint_with_metrics(
        rules.select(
            _ascii_lower(sanitise_text("host")).alias("host"),
            sanitise_text("path").alias("path"),
            "verdict",
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"), bool_and(is_valid).alias("is_sound"))
        .select(
            _range_key(_host_depth()),
            _host_depth().alias("depth"),
            concat("host", "path").alias("rule"),
            "verdict",
            "is_sound",
        ),
        depths=collect_set("depth"),
        longest=F.max(length("key")),
        unsound=F.min(when(~col("is_sound"), col("rule"))),
    )
    if intervals.metrics["unsound"] is not None:
        raise ValueError(
            f"the rule {intervals.metrics['unsound']!r} needs a plain host and one of {VERDICTS}"
        )
    return intervals


def _range_join(urls: DataFrame, intervals: CheckpointResult) -> DataFrame:
    """For each ``host`` and ``path``, return the most specific matching rule at each domain level that has one."""
    rules = intervals.frame.drop("is_sound")
    probes = (
        urls.withColumn(
            "depth", explode(lit(list(intervals.metrics["depths"])).cast("array<int>"))
        )
        .filter(col("depth") <= _host_depth())
        .withColumn("key", _range_key(col("depth")))
    )
    # Range boundaries come from a random sample, so checkpoint to keep the partition assignment stable.
    # Rules have a null host here, so they sort before URLs with the same key.
    events = checkpoint(
        probes.unionByName(rules, allowMissingColumns=True)
        .repartitionByRange("key", "host")
        .withColumn("slice", spark_partition_id())
    )
    initial_stacks = _initial_stacks_by_partition(
        events, rules, intervals.metrics["longest"] or 1
    )
    return events.sortWithinPartitions("slice", "key", "host").mapInArrow(
        partial(_sweep_intervals, initial_stacks), _MATCHES_SCHEMA
    )


def _initial_stacks_by_partition(
    events: DataFrame, rules: DataFrame, max_key_length: int
) -> dict[int, list[tuple[str, str, str]]]:
    """Return each partition's initial sweep stack: at most one rule per prefix of the partition's first key."""
    prefixes = (
        events.groupBy("slice")
        .agg(F.min("key").alias("first"))
        .selectExpr(
            "slice",
            f"explode(sequence(1, least(length(first), {max_key_length}))) AS n",
            "first",
        )
        .selectExpr("slice", "left(first, n) AS key")
    )
    stacks = defaultdict(list)
    for partition_id, *rule in sorted(
        prefixes.join(rules, "key").select("slice", "key", "rule", "verdict").collect()
    ):
        stacks[partition_id].append(tuple(rule))
    return dict(stacks)


def _sweep_intervals(
    already_open: dict[int, list], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_partition, stack = None, []
    for batch in batches:
        row_indices, rules, verdicts = [], [], []
        events = zip(
            *(batch[name].to_pylist() for name in ("slice", "key", "rule", "verdict"))
        )
        for row_idx, (partition_id, key, rule, verdict) in enumerate(events):
            if partition_id != current_partition:
                current_partition = partition_id
                stack = list(already_open.get(partition_id, ()))
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                row_indices.append(row_idx)
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
        if row_indices:
            matches = batch.select(["host", "path", "depth"]).take(row_indices)
            yield matches.append_column("rule", pa.array(rules)).append_column(
                "verdict", pa.array(verdicts)
            )
