"""Bitmap encoding of 64-bit id sets as ``slot`` and ``mask`` rows, each covering 64 consecutive ids.

Offsets are nearly consecutive, so aggregating with ``bit_or`` reduces the row count up to 64x before any shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    lit,
    shiftleft,
    shiftright,
)

_SLOT_BITS = 6


def _shift_to_bit_position(bit_pattern: int, number: Column) -> Column:
    bit_position = number.bitwiseAND((1 << _SLOT_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(bit_pattern).cast("long"), bit_position)


def slot_of(number: Column) -> Column:
    """Return the slot that contains an id."""
    return shiftright(number, _SLOT_BITS)


def slot_start(slot: Column) -> Column:
    """Return the smallest id in a slot's range."""
    return shiftleft(slot, _SLOT_BITS)


def bit_mask(number: Column) -> Column:
    """Return a mask with only this id's bit set."""
    return _shift_to_bit_position(1, number)


def holds(mask: Column, number: Column) -> Column:
    """Return whether an id's bit is set in its slot's mask. A null mask is treated as empty."""
    return mask.isNotNull() & (mask.bitwiseAND(bit_mask(number)) != 0)


def count_bits_below(mask: Column, number: Column) -> Column:
    """Count the set bits below an id's bit position in its slot's mask."""
    return bit_count(mask.bitwiseAND(bitwise_not(_shift_to_bit_position(-1, number))))
