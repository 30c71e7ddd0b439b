"""Every job with reference SQL returns the same rows as DuckDB does over the same raw tables:
the regular test tables, and a small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import diff_rows
from tests.conftest import data_dir
from vitrine.plans import jobs
from vitrine.plans.reference_sql import ORACLE_SQL


def folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_dir(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.normpath(os.path.join(data_dir(), folder))
    problems = diff_rows(getattr(jobs, name)(spark, path), path, ORACLE_SQL[name])
    assert not problems, "\n".join(problems)
