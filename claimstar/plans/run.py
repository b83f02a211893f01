"""Run parameters and output metrics for load steps."""

from dataclasses import dataclass
from datetime import date, datetime

from claimstar.sources.source import Source

CALENDAR_RANGE = (date(2020, 1, 1), date(2030, 12, 31))


@dataclass(frozen=True)
class LoadRun:
    """Parameters for one load run: the source, the load timestamp and the required calendar date range."""

    source: Source
    load_time: datetime
    calendar: tuple[date, date] = CALENDAR_RANGE


@dataclass(frozen=True)
class LoadMetrics:
    """A load step's written row count and, for fact tables, its rejected row count and the high-water mark used."""

    table: str
    loaded: int
    rejected: int = 0
    mark: date | None = None

    def __str__(self) -> str:
        fact_details = (
            f", {self.rejected} rejected, mark {self.mark}" if self.mark else ""
        )
        return f"{self.table}: {self.loaded} rows written{fact_details}"
