"""Column layout of daily station observations and of the tables derived from them.

A delivered data line has 41 comma-separated positional fields. The names below are the field
codes of the daily observation format, in delivery order; they are also the column names of the
raw record table.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 41 positional field codes of a daily observation line, in order (position 1 .. 41).
FIELD_CODES: tuple[str, ...] = (
    "STN", "Date", "DDVEC", "FHVEC", "FG", "FHX", "FHXH", "FHN", "FHNH", "FXX",
    "FXXH", "TG", "TN", "TNH", "TX", "TXH", "T10N", "T10NH", "SQ", "SP",
    "Q", "DR", "RH", "RHX", "RHXH", "PG", "PX", "PXH", "PN", "PNH",
    "VVN", "VVNH", "VVX", "VVXH", "NG", "UG", "UX", "UXH", "UN", "UNH", "EV24",
)

# Lineage columns every landed record carries: the delivering file and the line in it.
LINEAGE: tuple[str, ...] = ("file_id", "line_no")

# The 12 daily measures used for forecasting, in panel order; RH (precipitation) is the target.
MEASURES: tuple[str, ...] = (
    "DDVEC", "FHVEC", "FG", "TG", "SQ", "SP", "Q", "PG", "NG", "UG", "EV24", "RH",
)

# The 14 daily text columns kept from a record: station, day, 11 measures, then precipitation.
DAILY_COLUMNS: tuple[str, ...] = ("STN", "Date") + MEASURES

LAG_PREFIX = "Lag"


@dataclass(frozen=True)
class PanelSpec:
    """Names an entity/time panel: which column identifies the entity, which orders it in time,
    which columns are measured and which measure is the forecast target.

    The defaults describe the daily station layout; any other panel of entities observed over
    time can be described by passing other names.
    """

    entity: str = "STN"
    time: str = "Date"
    measures: tuple[str, ...] = MEASURES
    target: str = "RH"
    label: str = "WetDry"
    features: str = "features"

    def lag_name(self, column: str) -> str:
        return f"{LAG_PREFIX}{column}"

    @property
    def lag_time(self) -> str:
        return self.lag_name(self.time)

    @property
    def lag_measures(self) -> tuple[str, ...]:
        return tuple(self.lag_name(m) for m in self.measures)

    @property
    def lagged_columns(self) -> tuple[str, ...]:
        return (self.lag_time,) + self.lag_measures

    @property
    def panel_columns(self) -> tuple[str, ...]:
        return (self.entity, self.time) + self.measures

    @property
    def forecast_columns(self) -> tuple[str, ...]:
        """Columns of the supervised table: keys, lagged day, lagged measures, today's target."""
        return (self.time, self.entity) + self.lagged_columns + (self.target,)

    def feature_columns(self, columns: list[str] | tuple[str, ...] | None = None) -> tuple[str, ...]:
        """Feature columns by naming rule: names that start with the lag prefix and do not
        mention the time column, in table order."""
        cols = columns if columns is not None else self.forecast_columns
        return tuple(c for c in cols if c.startswith(LAG_PREFIX) and self.time not in c)


DEFAULT_SPEC = PanelSpec()

