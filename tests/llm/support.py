"""Synthetic documents for the corpus tests. All text is randomly generated."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()
_SHORT_WORDS = "a an as at by in is it of on or the to and".split()
# Column names that the operators use internally.
CLASHING_NAMES = """
shard size node root others row label lot family score place word words gram template span spans
n_words n_removed repeats ids part start length offset payload payload_digest key_hash class_id
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(_SYLLABLES, k=5)) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` words of capitalized sentences with periods and stop words."""
    sentences = []
    while count > 0:
        length = min(count, rng.randint(4, 14))
        sentence_words = [
            (
                rng.choice(_SHORT_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
        count -= length
    return " ".join(sentences)


def documents(
    spark, rows: Iterable[tuple[int | None, str | None]], num_partitions: int = 3
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def labels(spark, rows: Iterable[tuple[int | None, int | None]]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_NAMES})
