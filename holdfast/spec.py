"""Column roles for churn tables and allowed values for the scoring form."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ROW_KEY = "row_key"
LABEL = "label"
SEED = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Defines column roles so that operators work on any table with a binary target.

    Attributes:
        key: Unique ID column. Never used as a feature.
        target: Target column, stored as a string.
        numeric: Numeric features, stored as numbers or strings.
        categorical: Categorical features, stored as strings or integers.
        positive: The only target value that indicates a churned customer.
        negative: The canonical target value for a retained customer.
        zero_filled: Numeric features whose missing values are imputed with zero.
        flags: Binary (0/1) categorical features that can be treated as numeric in correlations.
        segments: Categorical features used as grouping dimensions in reports.
        ranges: Inclusive bounds for each numeric field on the scoring form.
        choices: Allowed values for each categorical field on the scoring form.
    """

    key: str
    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    positive: str = "Yes"
    negative: str = "No"
    zero_filled: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    segments: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, values: Mapping[str, object]) -> FeatureSpec:
        """Build a spec from parsed JSON, converting lists back to tuples."""
        return cls(**_list_to_tuple(values))

    @property
    def fields(self) -> tuple[str, ...]:
        """All model input columns in feature order: numeric first, then categorical."""
        return self.numeric + self.categorical


def _list_to_tuple(value: object) -> object:
    if isinstance(value, Mapping):
        return {key: _list_to_tuple(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value


# Drop-down options on the scoring form, in the column order of the customer table.
_YES_NO = ("Yes", "No")
_INTERNET_ADD_ON = ("Yes", "No", "No internet service")
_FORM_CHOICES = {
    "gender": ("Female", "Male"),
    "senior_citizen": ("0", "1"),
    "partner": _YES_NO,
    "dependents": _YES_NO,
    "phone_service": _YES_NO,
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "online_security": _INTERNET_ADD_ON,
    "online_backup": _INTERNET_ADD_ON,
    "device_protection": _INTERNET_ADD_ON,
    "tech_support": _INTERNET_ADD_ON,
    "streaming_tv": _INTERNET_ADD_ON,
    "streaming_movies": _INTERNET_ADD_ON,
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": _YES_NO,
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}

# Valid ranges for the scoring form's numeric inputs.
_FORM_RANGES = {
    "tenure": (0, 72),
    "monthly_charges": (0, 200),
    "total_charges": (0, 10_000),
}

SUBSCRIBERS = FeatureSpec(
    key="customer_id",
    target="churn",
    numeric=tuple(_FORM_RANGES),
    categorical=tuple(_FORM_CHOICES),
    zero_filled=("total_charges",),
    flags=("senior_citizen",),
    segments=("contract", "internet_service", "payment_method"),
    ranges=_FORM_RANGES,
    choices=_FORM_CHOICES,
)
