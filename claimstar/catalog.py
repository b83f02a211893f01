"""Registry of all jobs in the library, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimstar.analytics import jobs as analytics
from claimstar.extracts import jobs as extracts
from claimstar.models import jobs as models
from claimstar.plans import jobs as plans
from claimstar.quality import jobs as quality
from claimstar.reports import jobs as reports
from claimstar.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, quality, analytics, streaming, models, extracts)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
