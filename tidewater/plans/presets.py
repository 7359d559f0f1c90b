"""The settings that distinguish the three modelling methods.

``STATE_MEAN`` is the primary method: pH words are recoded, implausible samples are
dropped, zero readings are replaced by the state's training mean, each split is
standardised with its own statistics, the linear model is scored on validation and
the trees on test. ``GLOBAL_MEAN`` fills NULL features with global training means and
scales every split with training statistics. ``STATE_MEAN_RAW`` is the state-mean
preparation with unscaled model inputs, every model scored on validation and a
smaller tuning grid.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Hydrologic events a result may carry to be used (exact spelling).
KEPT_EVENTS = ("Storm", "Routine sample")
STORM_EVENT = "Storm"

# Units a result may carry to be used (exact spelling). They are not paired with
# characteristics: any of the four passes for any characteristic.
KEPT_UNITS = ("std units", "deg C", "mg/l", "uS/cm @25C")

# The expected unit of each measured characteristic.
EXPECTED_UNITS = {
    "Temperature, water": "deg C",
    "Specific conductance": "uS/cm @25C",
    "Oxygen": "mg/l",
    "pH": "std units",
}

# Units in which each measure is reported, and how a number becomes the expected unit.
CONVERSIONS = {
    "Temperature, water": {"deg C": lambda x: x, "deg F": lambda x: (x - 32) * 5 / 9},
    "Specific conductance": {"uS/cm @25C": lambda x: x, "uS/cm": lambda x: x, "umho/cm": lambda x: x,
                             "mS/cm": lambda x: x * 1000},
    "Oxygen": {"mg/l": lambda x: x},
    "pH": {"std units": lambda x: x},
}

# Characteristic names (exact) and the sample columns they become.
MEASURES = {
    "Temperature, water": "temperature",
    "Specific conductance": "conductance",
    "Oxygen": "oxygen",
    "pH": "pH",
}

# pH readings reported as words, and the numbers they stand for.
PH_WORDS = {"None": 0.0, "Mild": 3.0, "Moderate": 5.0}

# Plausibility bounds of the clean sample table, inclusive; None is open.
BOUNDS = {
    "pH": (0.0, 14.0),
    "temperature": (None, 80.0),
    "conductance": (None, 100000.0),
    "oxygen": (None, 100.0),
}

FEATURES = ("temperature", "conductance", "oxygen", "storm")
IMPUTED = ("temperature", "conductance", "oxygen")
LABEL = "pH"
KEYS = ("ActivityStartDate", "MonitoringLocationIdentifier")

# Report headers of the features, in model order.
FEATURE_HEADERS = ("Temperature, water", "Specific conductance", "Oxygen", "HydrologicEvent")

# Model labels of the comparison report.
MODEL_LABELS = ("Ridge Regression", "Decision Tree", "Random Forest", "Gradient Boosted Tree Regression")

SPLIT_WEIGHTS = (0.6, 0.2, 0.2)
SPLIT_SEED = 123


@dataclass(frozen=True)
class Preset:
    name: str
    recode_words: dict = field(default_factory=dict)
    bounds: dict = field(default_factory=dict)
    imputation: str = "state"          # "state" (zeros, per-state means) or "global" (NULL/NaN)
    scaling: str | None = "per_split"  # "per_split", "train" or None (raw features)
    linear_split: str = "validation"
    tree_split: str = "validation"
    max_depths: tuple = (1, 2, 3, 4, 5, 6)
    min_instances: tuple = (1, 2, 3, 4, 5, 6, 7, 8)
    method: int | None = 2


STATE_MEAN = Preset(
    name="state_mean",
    recode_words=PH_WORDS,
    bounds=BOUNDS,
    imputation="state",
    scaling="per_split",
    linear_split="validation",
    tree_split="test",
    method=2,
)

GLOBAL_MEAN = Preset(
    name="global_mean",
    recode_words={},
    bounds={},
    imputation="global",
    scaling="train",
    linear_split="validation",
    tree_split="validation",
    method=None,
)

STATE_MEAN_RAW = Preset(
    name="state_mean_raw",
    recode_words=PH_WORDS,
    bounds=BOUNDS,
    imputation="state",
    scaling=None,
    linear_split="validation",
    tree_split="validation",
    max_depths=(1, 2, 3, 4),
    min_instances=(1, 2, 3, 4, 5),
    method=2,
)
