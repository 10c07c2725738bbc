"""Homomorphic fingerprints of texts as multisets of paragraphs, using only built-in functions.

Each paragraph hashes to a vector of ``LANES`` integers, and a fingerprint is the sum of those
vectors modulo 2**32. Paragraph order is therefore ignored, duplicates count, and paragraphs
can be inserted or deleted without reading the rest of the text. The values are small and
centred on zero, which makes the vectors of different paragraphs nearly orthogonal, so
fingerprints also estimate text similarity. They are not cryptographically secure.

A paragraph is a non-empty line. Null and empty texts have an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.ordering import with_next
from meterlake.llm.texts import or_empty

LANES = 128
# Exclusive bound on the absolute value that one paragraph contributes to a lane.
_SPREAD = 128


def _wrap_to_int32(lane: Column) -> Column:
    return F.shiftright(F.shiftleft(lane, 32), 32).cast("int")


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text of any length, as ``array<int>``."""
    paragraphs = F.array_remove(F.split(or_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(lanes: Column, digest: Column) -> Column:
        return F.transform(
            lanes, lambda lane, i: lane + F.xxhash64(i, digest) % _SPREAD
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.transform(F.aggregate(digests, zeros, add_paragraph), _wrap_to_int32)


def insert(lanes: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after inserting ``paragraphs`` at any position."""
    return F.zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _wrap_to_int32(a.cast("long") + b)
    )


def delete(lanes: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing one occurrence of each paragraph in ``paragraphs``."""
    return F.zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _wrap_to_int32(a.cast("long") - b)
    )


def combined(lanes: Column | str) -> Column:
    """Aggregate a group's fingerprints into one, for example to fingerprint a corpus."""
    sums = (F.zeroifnull(F.sum(F.get(lanes, i))) for i in range(LANES))
    return F.transform(F.array(*sums), _wrap_to_int32)


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity score from 0 to 1, where only identical fingerprints score 1.

    It estimates the Dice coefficient of the paragraphs, with an error of about ``LANES ** -0.5``.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    distance = F.try_divide(
        sum_over_lanes(lambda a, b: (a - b) * (a - b)),
        sum_over_lanes(lambda a, b: a * a + b * b),
    )
    return F.greatest(1 - F.zeroifnull(distance), F.lit(0.0))


def as_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as eight lowercase hex digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(lane.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_edits(docs: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Fingerprint each document before and after an edit, to show how edits affect similarity.

    The edit replaces the last ``fraction`` of the code points, rounded down, with as many (or all)
    from the start of the next document. Only the affected paragraphs are rehashed.

    Returns ``doc_id``, ``text``, ``edited_text`` and the fingerprints ``original``, ``edited``
    and ``next`` for every row, including duplicates; other columns are ignored. Documents are
    ordered by ID (nulls first, ties broken by text). The last wraps around to the first, so a
    single document is paired with itself.
    """
    paired = with_next(
        docs.select("doc_id", or_empty().alias("text")),
        lambda text: F.struct(text.alias("text"), fingerprint(text).alias("lanes")),
    )
    text = F.col("own.text")
    edit_length = F.col("count").cast("int")
    segments = paired.withColumn(
        "count", F.floor(F.length(text) * fraction)
    ).withColumns(
        {
            "kept": F.left(text, F.length(text) - edit_length),
            "removed": F.right(text, edit_length),
            "added": F.left("next.text", edit_length),
        }
    )
    partial_paragraph = F.substring_index("kept", "\n", -1)
    prefix_fingerprint = delete("own.lanes", F.concat(partial_paragraph, "removed"))
    return segments.select(
        "doc_id",
        "own.text",
        F.concat("kept", "added").alias("edited_text"),
        F.col("own.lanes").alias("original"),
        insert(prefix_fingerprint, F.concat(partial_paragraph, "added")).alias(
            "edited"
        ),
        F.col("next.lanes").alias("next"),
    )
