"""Load schedules, and the mapping from each run to its input paths and table partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trackmart.storage import TableSpec


def _to_datetime(run: date) -> datetime:
    return run if isinstance(run, datetime) else datetime.combine(run, time())


def render_path_template(template: str, run: date) -> str:
    """A path template with the run's date for `{ds}` and its time for `{at}`, as in `log/{ds}/{at:%H}/`."""
    return template.format(ds=_to_datetime(run).date(), at=_to_datetime(run))


@dataclass(frozen=True)
class Schedule:
    """A load's run interval and the partition column that identifies each row's run. Times are timezone-naive UTC."""

    step: timedelta
    column: str
    data_type: str

    def runs(self, first_run: date, last_run: date) -> list[date]:
        """Return the runs from `first_run` to `last_run`, inclusive. A date without a time covers all runs that day."""
        start = _to_datetime(first_run)
        end = (
            last_run
            if isinstance(last_run, datetime)
            else datetime.combine(last_run, time.max)
        )
        if start > end:
            raise ValueError(
                f"the first run, {first_run}, is after the last, {last_run}"
            )
        if start.tzinfo or (start - datetime.min) % self.step:
            raise ValueError(f"no run starts at {first_run}")
        run_times = [
            start + i * self.step for i in range((end - start) // self.step + 1)
        ]
        return (
            [run_time.date() for run_time in run_times]
            if self.data_type == "date"
            else run_times
        )

    def split(self, spec: TableSpec) -> TableSpec:
        """Return a copy of `spec` partitioned by the run column, which becomes its first column."""
        data_columns = {
            name: data_type
            for name, data_type in spec.columns.items()
            if name != spec.partition_by
        }
        return replace(
            spec,
            columns={self.column: self.data_type, **data_columns},
            partition_by=self.column,
        )

    def is_among(self, runs: Sequence[date]) -> Column:
        """Return a filter for the given runs that enables partition pruning."""
        return expr(
            f"{self.column} IN ({', '.join(f'{self.data_type} {str(run)!r}' for run in runs)})"
        )


DAILY = Schedule(timedelta(days=1), "ds", "date")
HOURLY = Schedule(timedelta(hours=1), "run_hour", "timestamp_ntz")
