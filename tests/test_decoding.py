import math
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.analyses import captures
from meterlake.functions import thermometers
from meterlake.functions.registers import decode_float, decode_int, float_status
from meterlake.sources.catalog import MAX_ENTRIES, Catalog
from tests.building import CATALOG, at, make_dump_text, table, collect_sorted_tuples

NOON = at("2025-01-01 12:00")


def evaluate_on_words(spark, word_lists, *columns):
    frames = [{"time": NOON, "meter": 1, "address": 20, "words": w} for w in word_lists]
    aliased_columns = (column.alias(f"c{i}") for i, column in enumerate(columns))
    decoded_df = table(spark, "register_frames", frames).select("seq", *aliased_columns)
    return [row[1:] for row in collect_sorted_tuples(decoded_df)]


def evaluate_on_texts(spark, texts, *functions):
    dumps_df = table(
        spark,
        "w1_dumps",
        [{"time": NOON, "device_id": "", "payload": t} for t in texts],
    )
    aliased_columns = (
        function("payload").alias(function.__name__) for function in functions
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(dumps_df.select("seq", *aliased_columns))
    ]


def test_every_sign_and_exponent_decodes_exactly(spark):
    word_pairs = [
        [high, low] for high in range(0, 65536, 16) for low in (0, 1, 40_503, 65_535)
    ]
    float_values = [
        struct.unpack(">f", struct.pack(">HH", *pair))[0] for pair in word_pairs
    ]
    expected = [
        (
            (x, "ok")
            if math.isfinite(x)
            else (None, "nan" if math.isnan(x) else "infinite")
        )
        for x in float_values
    ]
    assert (
        evaluate_on_words(
            spark, word_pairs, decode_float("words"), float_status("words")
        )
        == expected
    )


def test_short_responses_decode_to_null(spark):
    decoded = evaluate_on_words(
        spark, [None, [], [32640]], decode_float("words"), float_status("words")
    )
    assert decoded == [(None, "short")] * 3


def test_decode_float_applies_offset_and_scale(spark):
    second_float = decode_float("words", offset=2, scale=10)
    assert evaluate_on_words(
        spark, [[16968, 0, 49088, 0], [16968, 0]], second_float
    ) == [(-15.0,), (None,)]


def test_decodes_unsigned_and_signed_integers(spark):
    columns = decode_int("words"), decode_int("words", signed=True)
    expected = [(0, 0), (32767, 32767), (32768, -32768), (65535, -1), (None, None)]
    assert (
        evaluate_on_words(spark, [[0], [32767], [32768], [65535], []], *columns)
        == expected
    )


def test_parses_thermometer_payloads(spark):
    texts = [
        make_dump_text(23187),
        make_dump_text(-1187),
        make_dump_text(62, "NO"),
        make_dump_text(-5),
        "",
        None,
    ]
    parsers = (
        thermometers.celsius,
        thermometers.logged_celsius,
        thermometers.checksum_ok,
    )
    assert evaluate_on_texts(spark, texts, *parsers) == [
        (23.187, Decimal("23.18"), True),
        (-1.187, Decimal("-1.18"), True),
        (0.062, Decimal("0.06"), False),
        (-0.005, Decimal("0.00"), True),
        (None, None, None),
        (None, None, None),
    ]


@st.composite
def garbled_texts(draw):
    """Simulate corruption by replacing a substring of a valid payload with random characters."""
    text = make_dump_text(draw(st.integers(-(10**9), 10**9)))
    start = len(text) - draw(st.integers(0, len(text)))
    noise = draw(st.text(" \n\r=-t09é", max_size=3))
    return text[:start] + noise + text[start + draw(st.integers(0, 3)) :]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(garbled_texts(), min_size=60, max_size=60))
def test_celsius_matches_reference_parser_on_corrupted_payloads(spark, texts):
    def parse_expected_celsius(text):
        fields = (text + "\n").split("\n")[1].split(" ") + [""] * 10
        millidegrees = fields[9][2:]
        digits = millidegrees.removeprefix("-")
        return (
            int(millidegrees) / 1000 if digits.isdigit() and len(digits) <= 8 else None
        )

    assert evaluate_on_texts(spark, texts, thermometers.celsius) == [
        (parse_expected_celsius(t),) for t in texts
    ]


def test_topic_reverses_serial_number_bytes(spark):
    device_ids = [
        "28-0123456789ab",
        "28-0123456789AB",
        "28-0123456789ab\n",
        " 28-0123456789ab",
        "28-01",
    ]
    assert (
        evaluate_on_texts(spark, device_ids, thermometers.topic_of)
        == [("AB8967452301",)] * 2 + [(None,)] * 3
    )


@pytest.mark.parametrize("quantity, meter", [("total_powr", 1), ("total_power", 3)])
def test_lookup_rejects_unknown_quantity_or_meter(spark, quantity, meter):
    with pytest.raises(ValueError, match="unknown"):
        captures.lookup_quantity(
            table(spark, "register_frames", []), CATALOG, quantity, meter
        )


def test_catalog_validates_size_and_column_names(spark):
    meters_df = table(spark, "meters", [{"meter": 1, "role": "house"}])

    def make_registers(count, prefix):
        quantity = F.concat(F.lit(prefix), "id").alias("quantity")
        return spark.range(count).select(quantity, F.col("id").alias("address"))

    assert Catalog.from_tables(make_registers(2, "q"), meters_df).channels == [
        "q0_1",
        "q1_1",
    ]
    with pytest.raises(ValueError, match="more than"):
        Catalog.from_tables(make_registers(MAX_ENTRIES, "q"), meters_df)
    with pytest.raises(ValueError, match="column names"):
        Catalog.from_tables(make_registers(1, "q'"), meters_df)
