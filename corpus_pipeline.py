"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous stage. Every stage except the last returns the
`documents` columns and drops any others. All columns are nullable, texts are never truncated on
read, and empty input produces empty output.

usage: python corpus_pipeline.py SOURCE_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.bpe import encode_bpe
from tabwright.llm.decontamination import find_contamination
from tabwright.llm.near_duplicates import drop_near_duplicates
from tabwright.llm.pieces import resolve_tokenizer_path
from tabwright.llm.queries import TOKENIZER
from tabwright.llm.storage import delete_materialized, materialize
from tabwright.llm.substrings import remove_repeats
from tabwright.llm.toxicity import fit_toxicity, score_toxicity
from tabwright.plans.skew import ensure_min_partitions
from tabwright.session import build_session
from tabwright.sources.tables import load_table, write_table

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null and empty texts score like the average document. Duplicate rows are all kept or all dropped.
    """
    train_df, labels_df = (
        load_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        ensure_min_partitions(docs.select(OUTPUT_COLUMNS)),
        fit_toxicity(train_df, labels_df),
    )
    return scored_df.filter("predicted = 0").select(OUTPUT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Exact duplicates are reduced to one row, null ids rank last, and rows without words are kept.
    """
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur more than once, and drop documents left empty as a result.

    Texts without a duplicate span are unchanged, including null and empty texts.
    """
    has_removed_words = F.col("n_removed") > 0
    n_chars = F.when(has_removed_words, F.length("kept_text")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_repeats(docs.select(OUTPUT_COLUMNS))
        .filter(~has_removed_words | (F.col("n_removed") < F.col("n_words")))
        .withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
        .select(OUTPUT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    flagged_df = find_contamination(
        docs.select(OUTPUT_COLUMNS), load_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(OUTPUT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids` and token count, with its id, language and source.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    encoded_df = encode_bpe(
        ensure_min_partitions(docs.select(OUTPUT_COLUMNS)),
        resolve_tokenizer_path(TOKENIZER),
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        delete_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit, and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "source", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where the Parquet table of token ids goes")
    args = parser.parse_args()
    write_table(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
