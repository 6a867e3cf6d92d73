"""Test floor domain constants and configurable flag rule parameters."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

# Sentinel value that a tester reports while its sensor is disconnected.
DISCONNECT_VALUE = -99.0

# Fallback standard deviation for a window with fewer than two voltages.
SINGLE_SAMPLE_STDDEV = 0.001

# The voltage of a healthy channel.
NOMINAL_VOLTAGE = 5.0

# A reading is late if the delay between measurement and arrival exceeds this threshold.
LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)

# Ground-truth labels assigned to readings by engineers. The flag rules do not use them.
NORMAL, NOISE, TRUE_FAIL, MISSING = LABELS = ("normal", "noise", "true_fail", "missing")

# Verdicts reported by a tester based on its own fixed limits.
PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"


@dataclass(frozen=True)
class FlagRules:
    """Thresholds for classifying a reading as noise, a true anomaly or a suspect.

    A reading is a *spike* if it exceeds ``voltage_limit`` and is more than ``sigma`` standard
    deviations from the mean of its window (the current row and ``preceding_rows`` before it).
    A spike is *noise* if both neighbours are below ``neighbour_limit``, and a *true anomaly* if
    either is at or above it. A *suspect* is within the voltage limit but has elevated voltage,
    temperature and test duration.

    The window includes the current row, so a window of n voltages cannot produce a z-score above
    (n - 1) / sqrt(n). With the defaults that is 3.015: only the first spike of a burst is flagged.

    ``version`` is recorded on the facts that these rules produce.
    """

    preceding_rows: int = 10
    sigma: float = 3.0
    voltage_limit: float = 8.0
    neighbour_limit: float = 7.0
    suspect_voltage: float = 6.5
    suspect_temperature: float = 55.0
    suspect_duration_ms: int = 300
    version: str = "v1.0.0"

    def __post_init__(self) -> None:
        if self.preceding_rows < 1:
            raise ValueError("preceding_rows must be at least 1")
        if self.sigma < 0:
            raise ValueError("sigma must not be negative")
        if not 0 < len(self.version) <= 20:
            raise ValueError("version must have 1 to 20 characters")


@dataclass(frozen=True)
class CostModel:
    """Parameters for estimating the savings from filtering noise.

    ``stop_rate`` is the fraction of false alarms that stop a line; each stop costs ``stop_cost``.
    """

    stop_rate: float = 0.02
    stop_cost: float = 50_000.0

    def __post_init__(self) -> None:
        if not 0 <= self.stop_rate <= 1:
            raise ValueError("stop_rate must lie between 0 and 1")
        if self.stop_cost < 0:
            raise ValueError("stop_cost must not be negative")

    @property
    def saving_per_noise(self) -> Decimal:
        """The saving per filtered noise reading, as a Decimal to avoid floating-point error."""
        return Decimal(str(self.stop_rate)) * Decimal(str(self.stop_cost))


DEFAULT_RULES = FlagRules()
DEFAULT_COSTS = CostModel()
