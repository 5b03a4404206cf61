"""Shared directory helpers and reliable checkpoints that survive executor loss."""

import pickle
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rooftop_analytics import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.rooftop.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Without that setting a local session falls back to a temporary folder. A cluster session raises,
    because a folder on one machine is of no use to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not (configured_dir or is_local(spark)):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="rooftop-analytics-")
        )
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else filesystem.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class CheckpointResult:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def join_hint(self) -> str:
        """Join hint for this DataFrame or a subset of it: broadcast if small enough, otherwise sort-merge."""
        return "broadcast" if self.fits_broadcast else "merge"

    def for_join(self) -> DataFrame:
        return self.frame.hint(self.join_hint)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    # Assign new attribute IDs, as joining a checkpoint to its source can make column references ambiguous.
    return df.toDF(*df.columns).checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``checkpoint`` for state carried across iterations.

    A checkpoint retains the optimizer's size estimate, which every join multiplies. After a dozen iterations
    the estimate has so many digits that planning stalls. Reading from Parquet resets it to the file size.
    """
    path = resolve_output_folder(df.sparkSession, None, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> CheckpointResult:
    """Checkpoint ``df``, collecting its row count, estimated size and any extra metrics in the same pass."""
    row_bytes_sql = " + ".join(
        _bytes(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS _rows"),
            F.expr(f"coalesce(sum(8L + {row_bytes_sql}), 0L) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = dict(observation.get)
    return CheckpointResult(
        checkpointed_df, observed.pop("_rows"), observed.pop("_bytes"), observed
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that stragglers in one do not block the others."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class, which executors may not have installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return f"(16L + {' + '.join(_bytes(f'{expr}.`{f.name}`', f.dataType) for f in data_type)})"
    if isinstance(data_type, ArrayType):
        item_bytes_sql = _bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_bytes_sql}), 8L)"
    return "8L"
