"""Named configurations for the standard analysis."""

import json
import re
from dataclasses import asdict, dataclass
from datetime import date

from afterdeal.domain import (
    COHORT_BEFORE,
    FEATURES,
    SHOCK_START,
    TARGETS,
    YEAR_PAIR,
    YEAR_RANGE,
)
from afterdeal.plans.growth import DRIVER_COLUMNS, validate_year_pair
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout


@dataclass(frozen=True)
class Scenario:
    """A named analysis configuration. Omitted settings default to the standard values."""

    name: str = "base"
    layout: Layout = STANDARD_LAYOUT
    cohort_before: date = COHORT_BEFORE
    years_before: date = SHOCK_START
    year_pair: tuple[int, int] = YEAR_PAIR
    year_range: tuple[int, int] = YEAR_RANGE
    features: tuple[str, ...] = FEATURES
    targets: tuple[str, ...] = TARGETS

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w -]*", self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a folder.")
        if unknown_columns := {*self.features, *self.targets} - {*DRIVER_COLUMNS}:
            raise ValueError(
                f"The model matrix has no {', '.join(sorted(unknown_columns))}."
            )
        validate_year_pair(self.year_pair)

    @classmethod
    def from_json(cls, text: str) -> "Scenario":
        """Parse a scenario from a JSON object with any subset of the keys ``to_json`` writes."""
        parsers = {
            "name": str,
            "layout": lambda fields: Layout(**fields),
            "cohort_before": date.fromisoformat,
            "years_before": date.fromisoformat,
        }
        settings = json.loads(text).items()
        return cls(**{key: parsers.get(key, tuple)(value) for key, value in settings})

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str, indent=2)


# The baseline, plus one variant each for the sheet layout, time periods and model terms.
SENSITIVITY_SCENARIOS = (
    Scenario(),
    Scenario("layout", layout=Layout(overviews=13)),
    Scenario(
        "years", cohort_before=date(2016, 3, 1), year_pair=(2, 4), year_range=(2, 4)
    ),
    Scenario(
        "terms",
        features=("multiple_paid", "sites", "margin_1y", "revenue_1y"),
        targets=("abs_revenue_growth", "margin_expansion"),
    ),
)
