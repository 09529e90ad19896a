"""Homomorphic multiset fingerprints of documents, built from native Spark expressions.

Each paragraph is hashed to a high-dimensional vector, and a document's fingerprint is the sum of
those vectors modulo a power of two (Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing", 1997). The fingerprint is therefore independent of paragraph order and can be updated
incrementally from only the changed paragraphs.

A paragraph is a non-empty line, with no normalization applied. Duplicate paragraphs count once per
occurrence. Null text is treated as empty, and both have an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

FINGERPRINT_DIM = 64

# Each paragraph adds a signed 16-bit value to each lane (vector component), modulo 2^32. The
# headroom prevents overflow on realistic documents, which lets `tanimoto_similarity` compare sums.
_PARAGRAPH_BITS = 16
_MODULUS = 2**32
_HEX_DIGITS = 8


def _centered_mod(lane: Column) -> Column:
    """Return the residue modulo `_MODULUS` that is closest to zero."""
    return F.pmod(lane + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2


def compute_fingerprint(text: ColumnOrName) -> Column:
    """Return the fingerprint of `text` as an array of `FINGERPRINT_DIM` integers."""
    paragraphs = F.array_remove(
        F.split(F.coalesce(as_column(text), F.lit("")), r"\r?\n"), ""
    )
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(sums: Column, digest: Column) -> Column:
        def add_to_lane(total: Column, lane: Column) -> Column:
            return total + F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

        return F.transform(sums, add_to_lane)

    zeros = F.array_repeat(F.lit(0).cast("long"), FINGERPRINT_DIM)
    return F.aggregate(
        digests, zeros, add_digest, lambda sums: F.transform(sums, _centered_mod)
    )


def insert_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return `fingerprint` with the paragraphs of `text` added, regardless of their position."""
    return F.zip_with(
        as_column(fingerprint),
        compute_fingerprint(text),
        lambda current, added: _centered_mod(current + added),
    )


def delete_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return `fingerprint` with the paragraphs of `text` removed. It must already include them."""
    return F.zip_with(
        as_column(fingerprint),
        compute_fingerprint(text),
        lambda current, removed: _centered_mod(current - removed),
    )


def tanimoto_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Tanimoto coefficient of two fingerprints, from 0 to 1. Only equal ones score 1.

    Vectors of different paragraphs are nearly orthogonal, so this estimates the Jaccard similarity
    of the two texts' paragraphs, with an error of about 0.08.
    """

    def sum_terms(term_fn) -> Column:
        terms = F.zip_with(
            as_column(left), as_column(right), lambda a, b: term_fn(a * 1.0, b)
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    squared_distance = sum_terms(lambda a, b: (a - b) * (a - b))
    dot_product = sum_terms(lambda a, b: a * b)
    distance_ratio = F.try_divide(squared_distance, F.greatest(dot_product, F.lit(0.0)))
    is_equal = as_column(left) == as_column(right)
    return F.when(is_equal, 1.0).when(
        ~is_equal, F.coalesce(1 / (1 + distance_ratio), F.lit(0.0))
    )


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string, for storage and grouping."""
    hex_lanes = F.transform(
        as_column(fingerprint), lambda lane: F.hex(lane.cast("int") + 2 * _MODULUS)
    )
    fixed_width_lanes = F.transform(
        hex_lanes, lambda lane: F.right(lane, F.lit(_HEX_DIGITS))
    )
    return F.lower(F.array_join(fixed_width_lanes, ""))


def from_hex(hex_string: ColumnOrName) -> Column:
    """Decode a hex string produced by `to_hex` back into a fingerprint."""
    hex_lanes = F.regexp_extract_all(
        as_column(hex_string), F.lit(f".{{{_HEX_DIGITS}}}"), 0
    )
    return F.transform(
        hex_lanes, lambda digits: _centered_mod(F.conv(digits, 16, 10).cast("long"))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Append the hex `fingerprint` of each full `text`, replacing any existing column of that name.

    Requires no shuffle. Duplicate rows are kept and get equal fingerprints, and empty input gives
    empty output.
    """
    return docs.withColumn("fingerprint", to_hex(compute_fingerprint("text")))
