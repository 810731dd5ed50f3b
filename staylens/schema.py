"""Customer table schemas and model feature specifications."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Tokens that source systems use for missing values.
PLACEHOLDERS = ("_", "", " ")


class InputError(ValueError):
    """Raised when a job's input data is invalid. The message names the offending columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the columns is missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"the input lacks these columns: {', '.join(missing_columns)}")


class Ratio(NamedTuple):
    """A derived feature: one preprocessed input divided by another."""

    name: str
    dividend: str
    divisor: str


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns, which of them are categorical, and the ratios derived from them.

    With ``categories=None``, types are inferred from the training data: a string input is
    categorical unless all of its non-missing values look numeric. A value is missing if it is null
    or exactly matches one of the ``placeholders``. The ``excluded`` columns are never used as
    inputs, even if they are listed in ``inputs``.
    """

    inputs: tuple[str, ...]
    categories: tuple[str, ...] | None = None
    ratios: tuple[Ratio, ...] = ()
    placeholders: tuple[str, ...] = PLACEHOLDERS
    excluded: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        inputs = tuple(name for name in self.inputs if name not in self.excluded)
        object.__setattr__(self, "inputs", inputs)
        if self.categories is not None:
            categories = tuple(
                name for name in self.categories if name not in self.excluded
            )
            object.__setattr__(self, "categories", categories)
        for ratio in self.ratios:
            if ratio.name in self.inputs or not {ratio.dividend, ratio.divisor} <= {
                *self.inputs
            }:
                raise InputError(
                    f"{ratio.name} must be a new name for the ratio of two inputs"
                )

    @property
    def numeric_inputs(self) -> tuple[str, ...]:
        return tuple(name for name in self.inputs if name not in self.categories)

    @property
    def features(self) -> tuple[str, ...]:
        """The model's features in order: the inputs, then the ratios."""
        return (*self.inputs, *(ratio.name for ratio in self.ratios))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        fields = json.loads(text)
        categories = fields["categories"]
        return cls(
            inputs=tuple(fields["inputs"]),
            categories=None if categories is None else tuple(categories),
            ratios=tuple(Ratio(*ratio) for ratio in fields["ratios"]),
            placeholders=tuple(fields.get("placeholders", PLACEHOLDERS)),
            excluded=tuple(fields.get("excluded", ())),
        )


INPUTS = (
    "surname",
    "credit_score",
    "geography",
    "gender",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "has_cr_card",
    "is_active_member",
    "estimated_salary",
)
CATEGORIES = ("surname", "geography", "gender")
RATIOS = (
    Ratio("age_tenure_ratio", "age", "tenure"),
    Ratio("balance_salary_ratio", "balance", "estimated_salary"),
)
CHURN_SPEC = FeatureSpec(INPUTS, CATEGORIES, RATIOS)
NUMERIC_INPUTS = CHURN_SPEC.numeric_inputs
FEATURES = CHURN_SPEC.features

TYPED_SPEC = FeatureSpec(
    ("given_name", "age", "gender", "balance"), ("given_name", "gender")
)

LABEL = "exited"
SATISFACTION = "recent_satisfaction_score"
ARRIVAL_ORDER = ("batch_date", "record_id")

# Names of the production model and its candidate replacement.
LIVE = "live"
CANDIDATE = "candidate"

_RAW_CELLS = ", ".join(f"{name} string" for name in (*INPUTS, LABEL))
_FILLS = ", ".join(
    f"{name} {'string' if name in CATEGORIES else 'double'}" for name in INPUTS
)

TABLES = {
    "churn_source": f"customer_id bigint, {_RAW_CELLS}",
    "scoring_feed": (
        "record_id bigint, batch_date date, as_of timestamp, customer_id bigint, "
        f"{_RAW_CELLS}, {SATISFACTION} string"
    ),
    "scoring_lines": "file_name string, line_no bigint, line_text string",
    "typed_customers": (
        "customer_id bigint, given_name string, age int, gender string, balance float, "
        "churn boolean"
    ),
    "model_fills": f"model_name string, {_FILLS}",
    "model_codes": (
        "model_name string, feature string, category string, code double, train_count bigint"
    ),
    "model_nodes": (
        "model_name string, tree_no int, node_no int, feature string, threshold double, "
        "left_no int, right_no int, n0 bigint, n1 bigint"
    ),
}
