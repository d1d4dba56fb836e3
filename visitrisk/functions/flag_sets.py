"""Bitsets of binary predictors, packed into integer columns.

Unlike arrays of names, bitsets have a fixed width, so Spark can merge them in a plain hash aggregate
and shuffle them at eight bytes per 63 predictors.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    call_function,
    col,
    concat,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from visitrisk.catalogue import Catalogue
from visitrisk.functions.arrays import string_array_literal
from visitrisk.sources.schemas import quoted

FLAGS_PER_WORD = 63
# Encodes a null, such as an unknown age, in a packed row. It is less than any valid value.
NULL_SENTINEL = -(2**63)


def pack_row(catalogue: Catalogue) -> Column:
    """Pack a dense matrix row into an array of generic predictors followed by flag bitmasks."""
    generic_sql = ", ".join(f"bigint({quoted(name)})" for name in catalogue.generic)
    flag_cols = catalogue.flag_columns
    words_sql = ", ".join(
        " | ".join(
            f"if({quoted(name)} > 0, {1 << bit}L, 0L)"
            for bit, name in enumerate(flag_cols[offset : offset + FLAGS_PER_WORD])
        )
        for offset in range(0, len(flag_cols), FLAGS_PER_WORD)
    )
    # The lambda also excludes this expression from the scan's whole-stage codegen. Otherwise the
    # generated code would be too large for the JVM to JIT-compile and would run three times slower.
    return expr(
        f"concat(transform(array({generic_sql}), x -> nvl(x, {NULL_SENTINEL}L)), array({words_sql}))"
    )


@dataclass(frozen=True)
class FlagSet:
    """A bitset over ``names``, stored in columns ``<prefix>0``, ``<prefix>1``, ...; null is treated as empty."""

    prefix: str
    names: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [
            f"{self.prefix}{word_index}"
            for word_index in range(len(self.names) // FLAGS_PER_WORD + 1)
        ]

    def collect(self, name_col: str) -> list[Column]:
        """Return aggregate expressions that collect the names in ``name_col`` into a bitset."""
        index = (
            array_position(string_array_literal(self.names), col(name_col)) - 1
        ).cast("int")
        mask = call_function("shiftleft", lit(1).cast("bigint"), index % FLAGS_PER_WORD)
        return [
            bit_or(when(floor(index / FLAGS_PER_WORD) == word_index, mask)).alias(
                column
            )
            for word_index, column in enumerate(self.columns)
        ]

    def union(self, *others: "FlagSet", where: str = "true") -> list[Column]:
        """Return aggregates that union this set and ``others`` across rows. All must have the same ``names``."""
        aggregates = []
        for columns in zip(self.columns, *(other.columns for other in others)):
            union_sql = " | ".join(f"coalesce({column}, 0)" for column in columns)
            aggregates.append(
                expr(f"bit_or(if({where}, {union_sql}, 0)) AS {columns[0]}")
            )
        return aggregates

    def size(self) -> Column:
        return expr(
            " + ".join(f"bit_count(coalesce({column}, 0))" for column in self.columns)
        )

    def members(self) -> Column:
        """Return the names in the set, in the order of ``names``."""
        return self._select(string_array_literal(self.names))

    def positions(self, offset: int) -> Column:
        """Return each member's index in ``names``, plus ``offset``."""
        indices = F.slice(
            sequence(lit(offset), lit(offset + len(self.names))), 1, len(self.names)
        )
        return self._select(indices)

    def cells(self) -> list[str]:
        """Return SQL expressions that unpack the bitset into one 0/1 column per name."""
        bit_positions = (
            divmod(index, FLAGS_PER_WORD) for index in range(len(self.names))
        )
        return [
            f"smallint(bit_get(coalesce({self.prefix}{word_index}, 0), {bit}))"
            for word_index, bit in bit_positions
        ]

    def _select(self, items: Column) -> Column:
        """Filter an array aligned with ``names`` to the elements whose bits are set."""

        def filter_by_word(word_index: int, column: str) -> Column:
            chunk = F.slice(items, word_index * FLAGS_PER_WORD + 1, FLAGS_PER_WORD)
            return F.filter(chunk, lambda _, bit: bit_get(column, bit) == 1)

        return concat(
            *[
                filter_by_word(word_index, column)
                for word_index, column in enumerate(self.columns)
            ]
        )
