"""The result type returned by jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("shelfcast")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and the metrics collected during its run."""

    table: DataFrame
    metrics: dict[str, float | None]


def finish_job(job: str, table: DataFrame, **metrics: float | None) -> JobResult:
    """Log a job's metrics and return them with its table."""
    log.info("%s finished: %s", job, metrics)
    return JobResult(table, metrics)
