"""Per-document token counts for flat token files that have no index.

Files are split into fixed-size blocks, so one huge file parallelizes as well as many small ones.
Each task finds the separators in its block with a single vectorized comparison. A prefix scan over
one summary row per block then gives the start offset and ordinal of each block's first document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.llm.arrays import RaggedArray
from tabwright.llm.batches import Batches
from tabwright.llm.storage import open_file, materialize
from tabwright.plans.skew import shuffle_partitions
from tabwright.sources.files import require_input

BLOCK_TOKENS = 4 * 1024 * 1024

_BLOCK_SCAN_SCHEMA = "file STRING, block BIGINT, ends ARRAY<BIGINT>, n_ends BIGINT, last_end BIGINT, is_open BOOLEAN"


def _blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Return one row per block of each non-empty file. Only the file listing is read."""
    files_df = (
        spark.read.format("binaryFile")
        .load(require_input(spark, path))
        .filter("length > 0")
    )
    last_block = F.expr(f"(length - 1) DIV {block_bytes}")
    block = F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block")
    return files_df.select("path", "length", block).repartition(
        shuffle_partitions(files_df)
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: np.dtype | str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files at `path`, which hold raw token IDs of `dtype`.

    Returns one row per document with `file`, `ordinal` (zero-based index within the file), `start`
    (token offset), `n_tokens` (excluding the separator) and `terminated`. Two consecutive separators
    delimit an empty document. Tokens after a file's last separator form an unterminated document.
    An empty file or directory yields no rows, and a file that ends mid-ID raises an error.
    """
    dtype = np.dtype(dtype)
    block_bytes = block_tokens * dtype.itemsize

    def scan_block(path: str, length: int, block: int) -> pa.RecordBatch:
        if length % dtype.itemsize:
            raise DataError(f"{path} ends within an id of {dtype.itemsize} bytes")
        with open_file(path) as file:
            token_ids = np.frombuffer(
                file.read_at(block_bytes, block * block_bytes), dtype
            )
        doc_ends = np.flatnonzero(token_ids == separator)
        is_unterminated = (block + 1) * block_bytes >= length and bool(
            token_ids[-1] != separator
        )
        doc_ends = block * block_tokens + (
            np.append(doc_ends, len(token_ids)) if is_unterminated else doc_ends
        )
        return pa.record_batch(
            {
                "file": [path],
                "block": [block],
                "ends": RaggedArray.of_lengths(doc_ends, [len(doc_ends)]).to_lists(),
                "n_ends": [len(doc_ends)],
                "last_end": [doc_ends.max(initial=-1)],
                "is_open": [is_unterminated],
            }
        )

    def scan_partition(batches: Batches) -> Batches:
        return (scan_block(**row) for batch in batches for row in batch.to_pylist())

    scanned_df = materialize(
        _blocks(spark, path, block_bytes).mapInArrow(
            scan_partition, _BLOCK_SCAN_SCHEMA
        ),
        "separators",
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = scanned_df.select(
        "file",
        "block",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    prev_ends = F.slice(F.concat(F.array("end_before"), "ends"), 1, F.size("ends"))
    doc_bounds = F.posexplode(
        F.arrays_zip(prev_ends.alias("previous"), F.col("ends").alias("end"))
    )
    return (
        scanned_df.join(offsets_df, ["file", "block"])
        .select("file", "documents_before", "last_end", "is_open", doc_bounds)
        .select(
            "file",
            (F.col("documents_before") + F.col("pos")).alias("ordinal"),
            (F.col("col.previous") + 1).alias("start"),
            (F.col("col.end") - F.col("col.previous") - 1).alias("n_tokens"),
            (~F.col("is_open") | (F.col("col.end") < F.col("last_end"))).alias(
                "terminated"
            ),
        )
    )
