"""Helpers for building small, fully synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.near_duplicates import BLOCK_SHINGLES
from tabwright.llm.parcels import SHARD_BYTES
from tabwright.settings import SMALL_TABLE_BYTES
from tests.support import frame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Low thresholds that force a few rows to be sharded like a very large corpus.
MANY_SHARDS_CONFIG = {
    SHARD_BYTES.key: "3000",
    BLOCK_SHINGLES.key: "900",
    SMALL_TABLE_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, so texts with different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, *enumerate(texts))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`, as tuples, or as scalars for a single column."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
