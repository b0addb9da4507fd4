"""Resolve the process date shared by all rules in a run."""

import inspect
import os
from collections.abc import Callable
from datetime import date
from functools import wraps
from typing import TypeVar

# Lets a scheduler pass the same process date (YYYY-MM-DD) to every job it launches.
AS_OF_ENV_VAR = "RULEBATCH_AS_OF"

Job = TypeVar("Job", bound=Callable)


def process_date(as_of: date | None = None) -> date:
    """Return ``as_of``, falling back to ``$RULEBATCH_AS_OF`` and then to today."""
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return as_of or (date.fromisoformat(env_value) if env_value else date.today())


def dated(job: Job) -> Job:
    """Decorate a job to resolve ``as_of`` once at startup, so it cannot change at midnight."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(*args, **kwargs):
        bound = signature.bind(*args, **kwargs)
        bound.arguments["as_of"] = process_date(bound.arguments.get("as_of"))
        return job(*bound.args, **bound.kwargs)

    return wrapper
