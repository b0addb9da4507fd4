from datetime import date
from types import SimpleNamespace

import pytest

from rulebatch import process_date
from rulebatch.process_date import AS_OF_ENV_VAR, dated


@dated
def job(source, output=None, as_of=None):
    return as_of


@pytest.mark.parametrize("scheduled", [None, date(2020, 2, 29)])
def test_as_of_resolves_from_argument_then_env_var_then_today(monkeypatch, scheduled):
    env_vars = {AS_OF_ENV_VAR: scheduled.isoformat()} if scheduled else {}
    monkeypatch.setattr(process_date, "os", SimpleNamespace(environ=env_vars))
    explicit_date = date(1999, 12, 31)
    today = date.today()
    assert (
        job("in", "out", explicit_date)
        == job("in", as_of=explicit_date)
        == explicit_date
    )
    assert job("in") in ([scheduled] if scheduled else [today, date.today()])
