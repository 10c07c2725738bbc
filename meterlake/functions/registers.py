"""Decoding of the 16-bit register words returned by electricity meters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit layout of an IEEE-754 single-precision float.
_FRACTION_BITS = 23
_EXPONENT_BIAS = 127
_NON_FINITE_EXPONENT = 0xFF
_WORD_SIGN_BIT = 0x8000


def _float_fields(words: Column | str, offset: int) -> tuple[Column, Column, Column]:
    high = F.get(words, offset)
    low = F.get(words, offset + 1)
    exponent = F.shiftright(high, 7).bitwiseAND(0xFF)
    fraction = F.shiftleft(high.bitwiseAND(0x7F), 16).bitwiseOR(low)
    return high >= _WORD_SIGN_BIT, exponent, fraction


def decode_float(words: Column | str, offset: int = 0, scale: float = 1.0) -> Column:
    """Decode two words at ``offset``, high word first, as a float32 losslessly widened to double.

    Truncated input, NaN and infinities return null so they cannot corrupt downstream aggregates.
    """
    is_negative, exponent, fraction = _float_fields(words, offset)
    significand = fraction + F.when(exponent > 0, 1 << _FRACTION_BITS).otherwise(0)
    power = F.greatest(exponent, F.lit(1)) - (_EXPONENT_BIAS + _FRACTION_BITS)
    factor = F.when(is_negative, -float(scale)).otherwise(float(scale))
    return F.when(
        exponent != _NON_FINITE_EXPONENT,
        significand * F.pow(F.lit(2.0), power) * factor,
    )


def float_status(words: Column | str, offset: int = 0) -> Column:
    """Return ``ok``, or the reason ``decode_float`` is null: ``short``, ``infinite`` or ``nan``."""
    _, exponent, fraction = _float_fields(words, offset)
    return (
        F.when(fraction.isNull(), "short")
        .when(exponent != _NON_FINITE_EXPONENT, "ok")
        .when(fraction == 0, "infinite")
        .otherwise("nan")
    )


def decode_int(words: Column | str, signed: bool = False, offset: int = 0) -> Column:
    """Decode one word as an unsigned or two's complement integer."""
    word = F.get(words, offset)
    return (
        F.when(word >= _WORD_SIGN_BIT, word - 0x10000).otherwise(word)
        if signed
        else word
    )
