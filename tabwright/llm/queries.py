"""Queries that apply each corpus operator to the full `documents` table of a source directory.

Large outputs, such as token lists and rewritten texts, are summarized by their size and a digest.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray
from tabwright.llm.batches import Batches
from tabwright.llm.bpe import decode_bpe, encode_bpe
from tabwright.llm.decontamination import find_contamination
from tabwright.llm.language_id import fit_language_id_model, identify_languages
from tabwright.llm.near_duplicates import find_near_duplicate_groups
from tabwright.llm.pieces import DocumentEncoder, resolve_tokenizer_path
from tabwright.llm.pitman_yor import score_documents
from tabwright.llm.storage import materialize
from tabwright.llm.substrings import remove_repeats
from tabwright.llm.token_records import read_records, write_records
from tabwright.llm.toxicity import fit_toxicity, score_toxicity
from tabwright.plans.skew import ensure_min_partitions
from tabwright.plans.workspace import new_work_dir
from tabwright.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC32 of the id, so any tool can reproduce the split.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language and count its language spans, holding out a third."""
    held_out = _in_fold(1, 3)
    model = fit_language_id_model(
        load_table(spark, sf_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(
        ensure_min_partitions(_load_documents(spark, sf_dir)), model
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a tenth."""
    return score_documents(
        ensure_min_partitions(_load_documents(spark, sf_dir)), ~_in_fold(0, 10)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = _load_documents(spark, sf_dir)
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85).drop(
        "text"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag contaminated documents, with their benchmark item count and highest-coverage item."""
    contamination = find_contamination(
        _load_documents(spark, sf_dir), load_table(spark, sf_dir, "benchmark")
    )
    max_coverage = F.array_max("leaks.coverage")
    top_item_id = F.get(
        "leaks.item_id",
        (F.array_position("leaks.coverage", max_coverage) - 1).cast("int"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        top_item_id.alias("item_id"),
        F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
    )


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = RaggedArray.of_lists(batch["ids"])
        checksums = np.array(
            [zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))], np.int64
        )
        with_counts = batch.drop_columns(["ids"]).append_column(
            "n_tokens", pa.array(ids.lengths)
        )
        yield with_counts.append_column("ids_crc32", pa.array(checksums))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and checksum each record."""
    output_dir = new_work_dir(spark, "token-records")
    encoder = DocumentEncoder(resolve_tokenizer_path(TOKENIZER), END_ID)
    write_records(_load_documents(spark, sf_dir), output_dir, encoder)
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return materialize(
        read_records(spark, output_dir).mapInArrow(_compute_checksums, schema),
        "digests",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    docs = _load_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    model = fit_toxicity(docs, load_table(spark, sf_dir, "labels").filter(~held_out))
    scored = score_toxicity(ensure_min_partitions(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    encoded = encode_bpe(
        ensure_min_partitions(_load_documents(spark, sf_dir)), tokenizer_path
    ).drop("text")
    digests = decode_bpe(encoded, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return materialize(digests, "digests")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, returning word counts and a digest of the kept words."""
    deduplicated = remove_repeats(_load_documents(spark, sf_dir), window=35)
    whitespace_pattern = r" [ \x09-\x0D]+|[\x09-\x0D][ \x09-\x0D]*"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), whitespace_pattern, " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
