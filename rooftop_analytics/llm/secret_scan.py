"""Incremental secret detection and redaction across all versions of all files.

Each text is a content-addressed *blob*, keyed by its SHA-256. A Parquet ledger records the rule versions
applied to each blob and the spans they found, but never the secrets themselves. Each run scans only the
(blob, rule) pairs missing from the ledger. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rooftop_analytics.filesystem import Folder
from rooftop_analytics.llm.rows import sanitise_text, unnest_columns, nest_columns
from rooftop_analytics.operators.joins import sparse_lookup_join
from rooftop_analytics.operators.key_filter import with_bloom_filter_flag
from rooftop_analytics.workspace import checkpoint_with_metrics, resolve_output_folder

# Each row is self-contained, so interrupted appends and concurrent runs are safe.
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<rule: string, start: long, end: long>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose capture ``group`` counts as a secret if it has at least ``min_length`` characters.

    Leftmost non-overlapping matches are found first, then filtered by length. Matches must be non-empty,
    and the group must end where the match ends: use a lookahead for any trailing context.

    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of the rule. Changing any field invalidates the rule's existing ledger entries."""
        # Omit ``whole_match`` when False, for compatibility with ledgers written without that option.
        parts = tuple(part for part in astuple(self) if part is not False)
        return f"{self.kind}@{hashlib.sha256(repr(parts).encode()).hexdigest()[:12]}"


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus other well-known secret formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
)


def scan_history(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``findings``, an array of (``kind``, ``start``, ``end``) structs sorted by start and then rule.

    Each row is a file version, identified by its other columns. Span offsets are in code points and
    the end is exclusive. The ledger in ``ledger_dir`` is updated first. If no directory is given, a
    new ledger is created in the shared folder.

    Null or empty texts get an empty array. Each distinct text is scanned once, in full, and duplicates
    get the same findings. Empty input returns no rows. An existing ``findings`` column is replaced.
    """
    spark = file_versions.sparkSession
    ledger_dir = resolve_output_folder(spark, ledger_dir, "secret-ledger")
    update_ledger(file_versions, ledger_dir, rules, text_col)
    findings = _get_current_findings(read_ledger(spark, ledger_dir), rules)
    joined = sparse_lookup_join(
        nest_columns(file_versions, blob=_blob_hash(text_col)), findings, ["blob"]
    )
    return unnest_columns(
        joined.withColumn(
            "findings", coalesce("findings", array().cast(_FINDINGS_SCHEMA))
        ),
        "findings",
    )


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each span found by ``scan_history`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent spans are merged into one mask. ``length`` names a text length column to
    update after redaction. Rows without findings, including those with null text, are unchanged.
    """
    scanned = scan_history(nest_columns(docs, text=col(text_col)), ledger_dir, rules)
    scanned = scanned.withColumn(
        "masked", when(size("findings") > 0, _mask_spans(sanitise_text("text"), mask))
    )
    redacted = col("row").withField(text_col, col("masked"))
    if length:
        redacted = redacted.withField(
            length, F.length("masked").cast(docs.schema[length].dataType)
        )
    return unnest_columns(
        scanned.withColumn(
            "row", when(isnull("masked"), col("row")).otherwise(redacted)
        )
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per scan of a blob, with the versions of the ``rules`` applied and their ``spans``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def update_ledger(
    file_versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> None:
    """Scan the (blob, rule) pairs missing from the ledger and append the results."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be at least one rule, and only one of each kind")
    spark = file_versions.sparkSession
    blobs = file_versions.select(
        _blob_hash(text_col).alias("blob"), sanitise_text(text_col).alias("text")
    )
    rule_versions = lit([rule.version for rule in rules])
    matches = concat(*map(_find_matches, rules))
    if not Folder(spark, ledger_dir).names("*.parquet"):
        scanned = _scan_distinct_blobs(
            blobs.withColumn("rules", rule_versions), matches
        )
    else:
        seen = (
            read_ledger(spark, ledger_dir)
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending = checkpoint_with_metrics(
            blobs.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select(
                "blob",
                coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
                    "rules"
                ),
            )
            .filter("size(rules) > 0")
        )
        if not pending.rows:
            return
        candidates = (
            with_bloom_filter_flag(blobs, pending, ["blob"], "may_be_due")
            .filter("may_be_due")
            .dropDuplicates(["blob"])
        )
        scanned = candidates.join(pending.for_join(), "blob").withColumn(
            "matches", matches
        )
    _build_ledger_rows(scanned).write.mode("append").parquet(ledger_dir)


def _blob_hash(text_col: str) -> Column:
    return unhex(sha2(sanitise_text(text_col), 256))


def _scan_distinct_blobs(blobs: DataFrame, matches: Column) -> DataFrame:
    """Return one row per blob with its ``matches``. Texts without duplicates are scanned map-side and not shuffled."""
    duplicate_blobs = checkpoint_with_metrics(
        blobs.groupBy("blob").count().filter("count > 1").select("blob")
    )
    maybe_duplicate = col("may_repeat")
    return (
        with_bloom_filter_flag(blobs, duplicate_blobs, ["blob"], "may_repeat")
        .withColumns(
            {
                "matches": when(~maybe_duplicate, matches),
                "text": when(maybe_duplicate, col("text")),
            }
        )
        .dropDuplicates(["blob"])
        .withColumn("matches", when(maybe_duplicate, matches).otherwise(col("matches")))
    )


def _build_ledger_rows(scanned: DataFrame) -> DataFrame:
    """Build ledger rows from each blob's newly applied ``rules`` and their ``matches``.

    Spark returns matched strings without their offsets, so each end offset is computed as the running
    sum of the lengths of the matches and the gaps before them.
    """
    running_window = (
        Window.partitionBy("blob", "match.rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct(
        "match.rule", (col("end") - col("match.length")).alias("start"), "end"
    )
    return (
        scanned.select(
            "blob", "rules", posexplode_outer("matches").alias("number", "match")
        )
        .withColumn("end", F.sum("match.advance").over(running_window))
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("match.is_secret"), span)).alias("spans"))
    )


def _find_matches(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its span ``length`` and ``advance`` (end minus previous end)."""
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: struct(
            lit(rule.version).alias("rule"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("is_secret"),
        ),
    )
    rule_applies = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(rule_applies, matches).otherwise(array())


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``findings`` per ``blob`` for the current rule versions, omitting blobs with none."""
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = transform(
        sort_array(collect_set(struct("start", "rule_number", "end"))),
        lambda span: struct(
            element_at(kinds, span["rule_number"]), span["start"], span["end"]
        ),
    )
    return (
        ledger.select("blob", inline("spans"))
        .withColumn(
            "rule_number",
            array_position(lit([rule.version for rule in rules]), col("rule")).cast(
                "int"
            ),
        )
        .filter("rule_number > 0")
        .groupBy("blob")
        .agg(sorted_findings.cast(_FINDINGS_SCHEMA).alias("findings"))
    )


def _mask_spans(text: Column, mask: str) -> Column:
    """Mask findings by sorting starts and ends separately and keeping the text where an end precedes the next start."""
    findings = col("findings")
    gaps = arrays_zip(
        array_prepend(sort_array(findings["end"]), lit(0).cast("long")).alias("start"),
        array_append(sort_array(findings["start"]), F.length(text).cast("long")).alias(
            "end"
        ),
    )
    gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(findings)),
    )

    # Slice fixed-width UTF-32, because each UTF-8 substring would rescan the text from the start.
    # Prepend a byte order mark so the decoder does not strip one that is part of the text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32,
            (4 * gap["start"] + 1).cast("int"),
            (4 * (gap["end"] - gap["start"])).cast("int"),
        )
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    segments = transform(
        array(encode(text, "UTF-32")),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(segments[0], mask)
