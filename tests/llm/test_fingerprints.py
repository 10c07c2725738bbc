import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm.fingerprints import (
    LANES,
    as_hex,
    combined,
    delete,
    fingerprint,
    fingerprint_edits,
    insert,
    similarity,
)
from tests.llm.corpus import documents, sort_by_id, edge_case_rows, get_executed_plan


def of(text):
    return fingerprint(F.lit(text).cast("string"))


def values(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    original, reordered, duplicated, resplit = values(
        spark, of("a b\nc"), of("c\n\na b\n"), of("a b\nc\nc"), of("a\nb c")
    )
    assert original == reordered
    assert original != duplicated and original != resplit


def test_null_and_empty_texts_have_zero_fingerprint(spark):
    assert values(spark, of(None), of(""), of("\n")) == ([0] * LANES,) * 3
    assert values(spark, similarity(of(None), of("")), similarity(of(""), of("a"))) == (
        1.0,
        0.0,
    )


def test_incremental_insert_and_delete_match_full_recompute(spark):
    updated, expected = values(
        spark,
        insert(delete(of("a\nb\nb\nc"), F.lit("b\na")), F.lit("d")),
        of("d\nb\nc"),
    )
    assert updated == expected


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), LANES)
    wrapped, restored, hex_digest = values(
        spark,
        insert(max_lanes, F.lit("a")),
        delete(insert(max_lanes, F.lit("a")), F.lit("a")),
        as_hex(of("a")),
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES
    assert re.fullmatch(f"[0-9a-f]{{{8 * LANES}}}", hex_digest)


def test_combined_fingerprint_matches_fingerprint_of_all_paragraphs(spark):
    docs = documents(spark, [(1, "a\nb"), (2, None), (3, "b")]).select(
        fingerprint("text").alias("f")
    )
    assert tuple(docs.agg(combined("f")).first()) == values(spark, of("b\nb\na"))


@pytest.mark.parametrize("shared", [0, 25, 75, 100])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    left, right = (
        "\n".join(map(str, range(start, start + 100))) for start in (0, 100 - shared)
    )
    assert values(spark, similarity(of(left), of(right)))[0] == pytest.approx(
        shared / 100, abs=0.2
    )


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_rows(),
        [(i**2, f"text {i}\nof many") for i in range(700)],
        [(4, "alone!")],
        [],
    ],
    ids=["odd", "many", "single", "empty"],
)
def test_edits_match_brute_force(spark, rows):
    sorted_rows = sort_by_id(rows)
    expected_rows = [
        (
            doc_id,
            text[: len(text) - len(text) // 4] + next_text[: len(text) // 4],
            next_text,
        )
        for (doc_id, text), (_, next_text) in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1]
        )
    ]
    expected_df = spark.createDataFrame(
        expected_rows, "doc_id long, edited string, next string"
    ).select(
        "doc_id", "edited", as_hex(fingerprint("edited")), as_hex(fingerprint("next"))
    )
    edits_df = fingerprint_edits(documents(spark, rows))
    actual_df = edits_df.select(
        "doc_id", "edited_text", as_hex("edited"), as_hex("next")
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_edits_use_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(fingerprint_edits(documents(spark, edge_case_rows(10))))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|SinglePartition", plan)
