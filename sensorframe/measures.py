"""Definitions of the two sensor feeds and their four measures."""

from dataclasses import dataclass

LOG = "log"
VIBRATION = "vibration"

FEED_TABLES = {LOG: "sensor_log", VIBRATION: "vibration_feed"}

# Expected sampling interval of each feed for a healthy machine.
SAMPLING_SECONDS = {LOG: 60, VIBRATION: 10}


@dataclass(frozen=True)
class Measure:
    """A sensor measure: its short name, raw record field, readings column and normal band."""

    name: str
    field: str
    column: str
    nominal: float
    tolerance: float

    @property
    def average(self) -> str:
        """Name of the hourly mean column."""
        return f"avg_{self.name}"

    @property
    def low(self) -> float:
        return self.nominal - self.tolerance

    @property
    def high(self) -> float:
        return self.nominal + self.tolerance

    @property
    def spike_level(self) -> float:
        """Threshold at or above which a value is treated as a sensor spike."""
        return 2 * self.nominal


# Nominal value and half-width of the normal band of each sensor.
TEMP = Measure("temp", "engine_temp_c", "engine_temp", 85.0, 5.0)
PSI = Measure("psi", "hydraulic_psi", "hydraulic_psi", 3000.0, 200.0)
RPM = Measure("rpm", "rpm", "rpm", 1800.0, 50.0)
VIB = Measure("vib", "vibration_hz", "vibration_hz", 50.0, 10.0)

LOG_MEASURES = (TEMP, PSI, RPM)
MEASURES = (*LOG_MEASURES, VIB)
FEED_MEASURES = {LOG: LOG_MEASURES, VIBRATION: (VIB,)}
