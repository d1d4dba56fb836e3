"""The predictor catalogue, which defines the feature matrix columns and their order."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Every matrix starts with these predictors and ends with the label column.
GENERIC_PREDICTORS = ("sex", "age", "events")
OUTCOME = "outcome"

# Non-predictor columns added during modelling. VISIT_COLUMN holds a visit's IDs and arrays.
VISIT_COLUMN = "_visit"
RESERVED_COLUMNS = (
    VISIT_COLUMN,
    OUTCOME,
    "row_id",
    "split",
    "fold",
    "probability",
    "prediction",
)

PREDICTOR_KINDS = ("generic", "drugs", "conditions")


class Predictor(NamedTuple):
    kind: str
    name: str
    position: int


@dataclass(frozen=True)
class Catalogue:
    """Predictor names by kind. Drugs and conditions are binary flags; generic predictors are integers."""

    drugs: tuple[str, ...]
    conditions: tuple[str, ...]
    generic: tuple[str, ...] = GENERIC_PREDICTORS

    def __len__(self) -> int:
        return len(self.predictors)

    @cached_property
    def predictors(self) -> list[Predictor]:
        entries = [
            (kind, name) for kind in PREDICTOR_KINDS for name in getattr(self, kind)
        ]
        return [
            Predictor(kind, name, position)
            for position, (kind, name) in enumerate(entries)
        ]

    @cached_property
    def columns(self) -> list[str]:
        """The matrix column name for each predictor.

        Line breaks in predictor names are replaced with spaces. Names can be ambiguous in Spark:
        a drug and a condition may share a name, and names may differ only in case. A flag whose name
        collides with another column gets its position appended, as in ``lithium#17``.
        """
        names = [
            re.sub(r"[\r\n]", " ", predictor.name) for predictor in self.predictors
        ]
        name_counts = Counter(name.casefold() for name in [*RESERVED_COLUMNS, *names])
        for position in range(len(self.generic), len(names)):
            if name_counts[names[position].casefold()] > 1:
                while name_counts[names[position].casefold()]:
                    names[position] += f"#{position}"
        return names

    @property
    def flag_columns(self) -> list[str]:
        return self.columns[len(self.generic) :]

    @cached_property
    def matrix_schema(self) -> dict[str, str]:
        """The column names and types of a dense matrix, with the outcome last."""
        types = [
            "bigint" if kind == "generic" else "smallint"
            for kind, _, _ in self.predictors
        ]
        return {**dict(zip(self.columns, types)), OUTCOME: "smallint"}
