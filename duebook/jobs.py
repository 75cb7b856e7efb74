"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook import streaming
from duebook.plans import (
    audit,
    changes,
    models,
    payments,
    quality,
    receivables,
    staffing,
    steps,
    weekly,
)

JOB_MODULES = (
    weekly,
    quality,
    receivables,
    payments,
    audit,
    staffing,
    changes,
    streaming,
    models,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
