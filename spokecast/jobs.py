"""Registry of all jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokecast.plans import (
    archive,
    audit,
    baseline,
    collection,
    coverage,
    dataset,
    directory,
    feed_checks,
    geography,
    listings,
    nightly,
    patterns,
    prediction,
    quality,
    risk,
    serving,
    timeline,
    training,
    trials,
)
from spokecast.streaming import answers, ingest, monitoring, stations

_JOB_MODULES = (
    *(collection, archive, feed_checks, quality, coverage, listings),
    *(dataset, baseline, risk, training, trials),
    *(directory, serving, prediction, nightly, audit),
    *(patterns, timeline, geography),
    *(ingest, stations, monitoring, answers),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
