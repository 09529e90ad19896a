"""Jobs that run the corpus operators on stored tables, and their command-line interface.

`documents` is always the path of a Parquet table with `doc_id` and `text`. Its other columns pass
through, except in the perplexity report and in token records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import cli
from tabwright.llm import decontamination, near_duplicates, substrings, toxicity
from tabwright.llm.bpe import decode_bpe, encode_bpe
from tabwright.llm.fingerprints import fingerprint_documents
from tabwright.llm.language_id import fit_language_id_model, identify_languages
from tabwright.llm.pieces import DocumentEncoder
from tabwright.llm.pitman_yor import score_documents
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.token_records import read_shuffled, write_records
from tabwright.plans.skew import ensure_min_partitions
from tabwright.sources.tables import scan_table


def run_language_id(spark: SparkSession, documents: str, examples: str) -> DataFrame:
    """Identify each document's languages with a model trained on `examples` (`text`, `lang`)."""
    model = fit_language_id_model(scan_table(spark, examples))
    return identify_languages(
        ensure_min_partitions(scan_table(spark, documents)), model
    )


def run_toxicity_scoring(
    spark: SparkSession,
    documents: str,
    labels: str,
    examples: str | None = None,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Score every document for toxicity.

    `labels` (`doc_id`, `toxic`) refer to the `examples` table, which defaults to `documents`.
    """
    training_docs = scan_table(spark, examples or documents)
    model = toxicity.fit_toxicity(training_docs, scan_table(spark, labels))
    return toxicity.score_toxicity(
        ensure_min_partitions(scan_table(spark, documents)), model, threshold
    )


def run_perplexity_scoring(
    spark: SparkSession, documents: str, trusted: str
) -> DataFrame:
    """Compute each document's perplexity under a model trained on the full `trusted` corpus."""

    def read_texts(path: str, is_trusted: bool) -> DataFrame:
        return scan_table(spark, path).select(
            "doc_id", "text", F.lit(is_trusted).alias("trusted")
        )

    all_docs = ensure_min_partitions(
        read_texts(trusted, True).union(read_texts(documents, False))
    )
    return (
        score_documents(all_docs, F.col("trusted")).filter("held_out").drop("held_out")
    )


def run_near_deduplication(
    spark: SparkSession,
    documents: str,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    threshold: float = near_duplicates.JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(
        scan_table(spark, documents), shingle_words=shingle_words, threshold=threshold
    )


def run_passage_removal(
    spark: SparkSession, documents: str, window: int = substrings.WINDOW
) -> DataFrame:
    """Return each document's repeated passages and its text with those passages removed."""
    return substrings.remove_repeats(scan_table(spark, documents), window)


def run_leak_search(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    min_match: int = decontamination.MIN_MATCH,
    threshold: float = decontamination.THRESHOLD,
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) that each document contains."""
    docs = scan_table(spark, documents)
    items = scan_table(spark, benchmark)
    return decontamination.find_contamination(
        docs, items, min_match=min_match, threshold=threshold
    )


def run_fingerprinting(spark: SparkSession, documents: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint_documents(ensure_min_partitions(scan_table(spark, documents)))


def run_encoding(spark: SparkSession, documents: str, tokenizer: str) -> DataFrame:
    """Encode each document as token `ids` using a BPE `tokenizer` file."""
    return encode_bpe(ensure_min_partitions(scan_table(spark, documents)), tokenizer)


def run_decoding(
    spark: SparkSession, encoded: str, tokenizer: str, readable: bool = False
) -> DataFrame:
    """Decode a table's token `ids` back into text."""
    return decode_bpe(
        ensure_min_partitions(scan_table(spark, encoded)), tokenizer, readable=readable
    )


def run_record_writing(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, folder: str
) -> dict[str, int]:
    """Write documents to `folder` as checksummed token records; return record and token counts."""
    index = write_records(
        scan_table(spark, documents), folder, DocumentEncoder(tokenizer, end_id)
    )
    num_records, num_tokens = index.agg(F.count("*"), F.sum("n_tokens")).first()
    return {"records": num_records, "tokens": num_tokens or 0}


JOBS: dict[str, Callable] = {
    "languages": run_language_id,
    "toxicity": run_toxicity_scoring,
    "perplexity": run_perplexity_scoring,
    "drop-near-duplicates": run_near_deduplication,
    "cut-repeats": run_passage_removal,
    "find-leaks": run_leak_search,
    "fingerprint": run_fingerprinting,
    "encode": run_encoding,
    "decode": run_decoding,
    "write-records": run_record_writing,
    "shuffle-records": read_shuffled,
    "count-tokens": count_tokens,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job and return the exit status."""
    return cli.run(cli.build_parser(__package__, JOBS).parse_args(argv))
