"""Dashboard data: KPIs, five charts and the highlights shown below them."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators import ridership, weather_impact
from spokehouse.operators.selection import DEFAULT_SELECTION, Selection, select_slice
from spokehouse.sources.tables import CachedTable, StoredTable

log = logging.getLogger(__name__)

PANEL_QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": ridership.kpis,
    "trend": ridership.rolling_daily_trips,
    "peak_and_trough": ridership.peak_and_trough_day,
    "temperature_points": weather_impact.temperature_points,
    "temperature": weather_impact.temperature_correlation,
    "share": weather_impact.rider_share_by_band,
    "share_uplift": weather_impact.casual_share_uplift,
    "day_type": weather_impact.avg_trips_by_day_type,
    "snow_drop": weather_impact.snow_drop,
    "baseline": ridership.seasonal_baseline,
    "best_and_worst": ridership.best_and_worst_month,
}

# A selection has one row per date, system and rider type. Up to this many use one partition to avoid shuffles.
ROWS_PER_TASK = 500_000

# Each panel is sorted by whichever of these columns it has. Day types are displayed alphabetically.
_DISPLAY_ORDER = (
    "extreme",
    "trip_date",
    "month_start",
    "band_order",
    "day_type",
    "system",
    "member_casual",
)

# SQL expressions for each chart's label, rider type and value in the long-format output.
_CHART_EXPRESSIONS = {
    "trend": ("string(trip_date)", "NULL", "rolling_28d"),
    "temperature": ("'r'", "member_casual", "r"),
    "share": ("temp_band", "member_casual", "pct"),
    "day_type": ("day_type", "member_casual", "avg_trips"),
    "baseline": ("left(string(month_start), 7)", "NULL", "pct_diff"),
}


class Dashboard:
    """Panel data for one selection, computed from a snapshot of the serving table taken at construction.

    The selection is read once and cached in executor memory until `release` is called.
    """

    def __init__(
        self,
        serving: StoredTable | CachedTable,
        selection: Selection = DEFAULT_SELECTION,
    ):
        self._cached = select_slice(serving.read(), selection).persist()
        num_rows = self._cached.count()
        self.selected = (
            self._cached.coalesce(1) if num_rows <= ROWS_PER_TASK else self._cached
        )
        self.is_empty = not num_rows
        if self.is_empty:
            log.warning("No data for %s", selection)

    def release(self) -> None:
        """Unpersist the cached selection."""
        self._cached.unpersist()

    def _rows(self, name: str) -> DataFrame:
        df = PANEL_QUERIES[name](self.selected)
        return df.where(F.lit(False)) if self.is_empty else df

    def answer(self, name: str) -> DataFrame:
        """Return the full result of one of the `PANEL_QUERIES` in display order; empty if the selection is empty."""
        df = self._rows(name)
        sort_columns = [column for column in _DISPLAY_ORDER if column in df.columns]
        return df.orderBy(*sort_columns) if sort_columns else df

    def figures(self) -> DataFrame:
        """Return the KPIs and chart values in long format: `panel`, `label`, `member_casual` and `figure`."""
        kpis = (
            self._rows("kpis")
            .unpivot([], None, "label", "figure")
            .selectExpr(
                "'kpis' AS panel", "label", "string(NULL) AS member_casual", "figure"
            )
        )
        charts = (
            self._rows(name).selectExpr(f"'{name}'", *columns)
            for name, columns in _CHART_EXPRESSIONS.items()
        )
        return reduce(DataFrame.union, charts, kpis)

    def export(self, folder: str) -> None:
        """Write each panel as JSON Lines to `folder/<name>` for a front end. The folder must be new."""
        for name in PANEL_QUERIES:
            self.answer(name).write.json(f"{folder}/{name}", ignoreNullFields=False)
