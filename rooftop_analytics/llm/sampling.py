"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, monotonically_increasing_id

from rooftop_analytics.llm.rows import sanitise_text
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import materialize_to_parquet


@dataclass(frozen=True)
class SampleBound:
    """Limits on a sample's row count and total size. Texts over ``max_bytes / 4`` are skipped, not truncated."""

    max_rows: int = 20_000
    max_bytes: int = 32 * 2**20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound,
    balanced: bool = False,
) -> tuple[pa.Array, pa.Array]:
    """Sample texts and their labels from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Sampling is hash-based, so the sample and its order do not depend on partitioning. Ids are sampled
    first, so only the selected texts are shuffled. Null ids and labels are dropped, and rows are
    deduplicated on (text, label). ``balanced`` gives rare labels the same share as common ones.
    """
    examples = materialize_to_parquet(
        docs.select("doc_id", "text")
        .join(
            broadcast(_sample_ids(docs, labels, sample_bound.max_rows, balanced)),
            "doc_id",
        )
        .select("priority", "label", sanitise_text("text").alias("text"))
        .selectExpr(
            "*", "xxhash64(text, label) AS content", "octet_length(text) AS size"
        )
        .filter(col("size") <= sample_bound.max_bytes // 4)
        .withColumn("example", monotonically_increasing_id())
    )
    candidates = (
        examples.groupBy("content", "size")
        .agg(F.min("priority").alias("priority"), F.min("example").alias("example"))
        .orderBy("priority", "content")
        .limit(sample_bound.max_rows)
        .toArrow()
        .sort_by([("priority", "ascending"), ("content", "ascending")])
    )
    n_selected = np.searchsorted(
        np.cumsum(candidates["size"].to_numpy()), sample_bound.max_bytes, "right"
    )
    selected_ids = docs.sparkSession.createDataFrame(
        candidates.select(["example"])[:n_selected]
    )
    sample = (
        examples.join(broadcast(selected_ids), "example")
        .orderBy("content")
        .select("text", "label")
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()


def _sample_ids(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool
) -> DataFrame:
    """Return the ``max_rows`` labelled ids with the lowest ``priority`` (approximate hash rank within the stratum)."""
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .distinct()
    )
    labels = labels.withColumn("stratum", col("label") if balanced else isnull("label"))
    return (
        lookup_join(labels, labels.groupBy("stratum").count(), ["stratum"], "inner")
        .selectExpr(
            f"abs(xxhash64(doc_id) / {2.0**63}d) * count AS priority", "doc_id", "label"
        )
        # Pre-filter to keep the final sort small, regardless of the number of labelled rows.
        .filter(col("priority") <= 2 * max_rows + 100)
        .orderBy("priority", "doc_id", "label")
        .limit(max_rows)
    )
