"""The study protocol: inclusion criteria and definitions of events and outcomes."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

from visitrisk.errors import InputError
from visitrisk.functions.demographics import age_at_visit


@dataclass(frozen=True)
class Study:
    """Study protocol parameters and the row predicates derived from them.

    Each predicate takes a column name and evaluates to null, so never matches, when that column is null.
    """

    # OMOP concept IDs for an emergency visit and for death by suicide.
    emergency_concept: int = 9203
    suicide_concept: int = 4303690
    # Observation values that mark a visit as a self-harm case.
    case_labels: tuple[str, ...] = (
        "potential_cases_fin: 1",
        "potential_cases_fin: 2",
        "potential_cases_fin: 3",
    )
    first_day: date = date(2014, 1, 1)
    last_day: date = date(2019, 12, 31)
    min_age: int = 18
    lookback_months: int = 12
    follow_up_months: int = 12

    def __post_init__(self) -> None:
        if not self.case_labels:
            raise InputError("A study needs at least one case label")
        if self.first_day > self.last_day:
            raise InputError(
                f"The study ends on {self.last_day}, before {self.first_day}"
            )
        if min(self.lookback_months, self.follow_up_months) < 1:
            raise InputError("Lookback and follow-up must each last at least one month")

    @classmethod
    def from_protocol(cls, protocol: Mapping[str, Any]) -> "Study":
        """Build a study from a parsed JSON object, using defaults for omitted fields."""
        defaults = cls().to_protocol()
        values = dict(protocol)
        for name, value in protocol.items():
            if name not in defaults:
                raise InputError(
                    f"A protocol has no field {name}, only {', '.join(defaults)}"
                )
            if type(value) is not type(defaults[name]):
                raise InputError(
                    f"Expected {name} to be like {defaults[name]!r}, not {value!r}"
                )
            if isinstance(value, list):
                values[name] = tuple(map(str, value))
            elif isinstance(value, str):
                try:
                    values[name] = date.fromisoformat(value)
                except ValueError as error:
                    raise InputError(f"{name} is not a date: {value!r}") from error
        return cls(**values)

    def to_protocol(self) -> dict[str, Any]:
        iso_dates = {
            "first_day": self.first_day.isoformat(),
            "last_day": self.last_day.isoformat(),
        }
        return asdict(self) | iso_dates | {"case_labels": list(self.case_labels)}

    def is_case(self, observation_col: str) -> Column:
        return col(observation_col).isin(*self.case_labels)

    def is_emergency(self, care_setting_col: str) -> Column:
        return col(care_setting_col) == self.emergency_concept

    def is_suicide(self, cause_concept_col: str) -> Column:
        return col(cause_concept_col) == self.suicide_concept

    def in_period(self, date_col: str) -> Column:
        return col(date_col).between(self.first_day, self.last_day)

    def is_adult(self, visit_start_col: str) -> Column:
        """Check whether the patient's age at the visit, based on ``year_of_birth``, is at least ``min_age``."""
        return age_at_visit(visit_start_col) >= self.min_age
