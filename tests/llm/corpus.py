"""Small corpora for tests. All words, hosts and credentials in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rooftop_analytics.llm.queries import TABLES
from tests.builders import make_arrow_table, frame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names of the intermediate columns used by the operators and their joins.
CONFLICTING_COLUMN_NAMES = """
    row host signals result blob rules masked node text_key signature leader block item piece length task slot
    key depth slice digest size payload label priority votes document count _salt _fan_out _right_doc_id
""".split()


def prose(seed, n_words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, unusual characters, and duplicate IDs and rows."""
    return [
        (1, None, "en", "a", None),
        (2, "", "en", "a", 0),
        (3, " \n\t\x0b\r\n", None, None, 6),
        (None, prose("no id"), "en", "b", 1),
        (None, None, None, None, None),
        (4, prose("twice"), "en", "b", 1),
        (4, prose("twice"), "en", "b", 1),
        (5, prose("one text"), "en", None, 1),
        (5, prose("another text"), None, "c", 1),
        (
            6,
            "\ufeff😀 naïve\u00a0café \x00 漢字 ### $$$\nsame line\n\nsame line\n \n",
            "en",
            "c",
            1,
        ),
        (-7, prose("long", 4_000), "en", "c", 1),
        (2**62, "12 34 !?", "en", "c", 8),
    ]


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of the leading columns, or from texts, using their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, TABLES["documents"], rows, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(folder: Path, **tables: list) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(statement))
