"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
accepts null ids, sources and texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rooftop_analytics import filesystem
from rooftop_analytics.llm import (
    decontamination,
    host_rules,
    jaccard_join,
    packing,
    secret_scan,
)
from rooftop_analytics.llm.queries import read_table
from rooftop_analytics.session import build_session
from rooftop_analytics.sinks.parquet import find_last_completed_run, next_run_folder
from rooftop_analytics.workspace import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected source."""
    return host_rules.drop_rejected(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Texts with no words form one cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a ``benchmark`` table item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents, and recompute ``n_chars`` where the text changed."""
    return secret_scan.redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is checkpointed as Parquet in ``<stage>/run-<n>`` under ``output_dir`` (by default a new
    subfolder of the shared folder) and read back for the next stage. Rerunning with the same ``output_dir``
    resumes from the first incomplete stage.
    """
    output_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = filesystem.join(output_dir, name)
        if not (path := find_last_completed_run(spark, stage_dir)):
            path = next_run_folder(spark, stage_dir)
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(filesystem.escape_glob(path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
