"""Predefined corpus queries. Each takes a SparkSession and a directory of tables named ``<table>.parquet``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from rooftop_analytics import filesystem
from rooftop_analytics.llm import (
    decontamination,
    host_rules,
    jaccard_join,
    language_id,
    packing,
    quality_classifier,
    secret_scan,
    toxicity,
    url_filter,
)
from rooftop_analytics.sources.tables import read_parquet

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Default URL policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its schema in ``TABLES``. Raises an error if a column is missing."""
    return read_parquet(
        spark,
        StructType.fromDDL(TABLES[table]),
        filesystem.join(data_dir, f"{table}.parquet"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans for all rules.

    A base rule's span is its whole match, so an assignment's span includes both the name and the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=True) if rule.kind == "assign" else rule
        for rule in secret_scan.RULES
    ]
    return secret_scan.scan_history(
        read_table(spark, data_dir, "documents"), ledger_dir, rules
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using labels from the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(quality_classifier.score_quality(docs, model), threshold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position and edit distance."""
    return decontamination.find_leaks(
        *(read_table(spark, data_dir, table) for table in ("documents", "benchmark"))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether the document and its source pass the rules.

    ``base_failed`` covers only the length and repeated-word rules.
    """
    evaluated = host_rules.evaluate_documents(
        read_table(spark, data_dir, "documents"), columns=["doc_id"]
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        *(
            "kept",
            array_join("failed_rules", ",").alias("failed_rules"),
            "host_failure_rate",
            "host_rejected",
        ),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and return each document's cluster and link count."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's probability of being toxic, using the voters and labels from the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), threshold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = language_id.train_language_model(
        docs, docs.filter("NOT held_out").selectExpr("doc_id", "lang AS label")
    )
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, based on the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )
