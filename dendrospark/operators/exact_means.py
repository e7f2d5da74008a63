"""Exact sums and means of distances as columns, for ties that doubles cannot decide.

A sum of doubles depends on the order of addition, and two different means can round to the same
double. Here a distance is a whole number of ``2**low``, written in digits of 16 bits, one BIGINT
column per digit, the most significant first. Digits add up column by column. The mean of such a sum
over ``n`` pairs is a long division by ``n``, carried on for enough extra digits that two different
means of the table differ in some digit. Its digits, as an array, order means exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import frexp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 16
BASE = 1 << BITS
# Exponent of the smallest positive double.
SMALLEST = -1074


def carry(digits: Sequence[Column]) -> list[Column]:
    """The same number with every digit but the first brought back into 0..BASE-1."""
    over, out = F.lit(0).cast("bigint"), []
    for i, digit in reversed(list(enumerate(digits))):
        total = digit + over
        out.append(total.bitwiseAND(F.lit(BASE - 1)) if i else total)
        over = F.shiftright(total, BITS)
    return out[::-1]


@dataclass(frozen=True)
class ExactDigits:
    """``whole`` digits hold a sum in units of ``2**low``; means carry ``extra`` digits more."""

    low: int
    whole: int
    extra: int

    @classmethod
    def of(cls, pairs: DataFrame, dist: str, largest_group: int) -> ExactDigits:
        """Digits that hold every value of ``dist`` and tell apart all means in a group of so many points."""
        size = F.abs(dist)
        least, most = pairs.agg(F.min(F.when(size > 0, size)), F.max(size)).first()
        if least is None:
            least = most = 1.0
        low = min(0, max(frexp(least)[1] - 53, SMALLEST))
        # Means over m and n pairs differ by at least 1 / (m * n) units.
        products = (largest_group * largest_group // 4 + 1).bit_length()
        return cls(low, -(-(frexp(most)[1] - low) // BITS), -(-(2 * products + 2) // BITS))

    @property
    def columns(self) -> list[str]:
        return [f"digit_{i}" for i in range(self.whole)]

    def split(self, dist: str) -> list[Column]:
        """The digits of a column of doubles, all with its sign."""
        rest, sign, out = F.abs(dist), F.signum(dist).cast("bigint"), []
        for i, name in enumerate(self.columns):
            unit = F.lit(2.0 ** (self.low + BITS * (self.whole - 1 - i)))
            out.append((F.floor(rest / unit).cast("bigint") * sign).alias(name))
            rest = rest % unit
        return out

    def carried(self) -> list[Column]:
        """The digit columns, carried."""
        return [digit.alias(name) for name, digit in zip(self.columns, carry([F.col(c) for c in self.columns]))]

    def squares(self, largest_group: int) -> ExactDigits:
        """Digits for sums of squared distances and for what they say about merging clusters of such a group.

        Two leading digits are spare, so that sums can be weighted by cluster sizes.
        """
        products = (largest_group ** 3 // 4 + 1).bit_length()
        return ExactDigits(2 * self.low, 2 * self.whole + 2, -(-(2 * products + 2) // BITS))

    def squared(self) -> list[Column]:
        """The digits of :meth:`squares` for the distance in the digit columns."""
        out = [F.lit(0).cast("bigint")] * (2 * self.whole + 2)
        for i, a in enumerate(self.columns):
            for j, b in enumerate(self.columns):
                out[i + j + 3] = out[i + j + 3] + F.col(a) * F.col(b)
        return [digit.alias(f"digit_{i}") for i, digit in enumerate(out)]

    def mean(self, n: Column) -> Column:
        """Digits of the carried sum divided by ``n``: an array that orders as the exact means do."""
        return self.divided([F.col(c) for c in self.columns], n)

    def divided(self, number: Sequence[Column], n: Column) -> Column:
        """Digits of any carried number divided by ``n``."""
        digits = [*number] + [F.lit(0).cast("bigint")] * self.extra
        rest = F.pmod(digits[0], n)
        out = [F.call_function("div", digits[0] - rest, n)]
        for digit in digits[1:]:
            value = rest * F.lit(BASE) + digit
            out.append(F.call_function("div", value, n))
            rest = value % n
        return F.array(*out)

    def number(self, digits: Sequence[int]) -> int:
        """The whole number that digits stand for."""
        total = 0
        for digit in digits:
            total = total * BASE + int(digit)
        return total

    def mean_digits(self, mean: Fraction) -> list[int]:
        """What :meth:`mean` gives for a mean known as a fraction."""
        number, out = (mean * (1 << (BITS * self.extra - self.low))).__floor__(), []
        for _ in range(self.whole + self.extra - 1):
            number, digit = divmod(number, BASE)
            out.append(digit)
        return [number, *reversed(out)]

    def nearest_double(self, digits: Sequence[int]) -> float:
        """The double nearest to a mean given by its digits."""
        return self.number(digits) / (1 << (BITS * self.extra - self.low))

    def fraction(self, digits: Sequence[int]) -> Fraction:
        """The exact value of a mean's digits."""
        return Fraction(self.number(digits), 1 << (BITS * self.extra - self.low))
