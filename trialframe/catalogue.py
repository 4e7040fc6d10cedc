"""Registry of jobs by name. A job takes a SparkSession and input folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from trialframe.plans.events import jobs as events
from trialframe.plans.exposure import jobs as exposure
from trialframe.plans.laboratory import jobs as laboratory
from trialframe.plans.listings import jobs as listings
from trialframe.plans.models import jobs as models
from trialframe.plans.qualifiers import jobs as qualifiers
from trialframe.plans.quality import jobs as quality
from trialframe.plans.subjects import jobs as subjects
from trialframe.plans.transport import jobs as transport
from trialframe.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    transport,
    qualifiers,
    subjects,
    exposure,
    events,
    laboratory,
    quality,
    listings,
    models,
    streaming,
)
