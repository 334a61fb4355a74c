"""Every job with a reference SQL file returns what the SQL states, at sf0.01 and on odd data."""

import pytest

from cofollow.plans import daily, graph, history, ingest, reports, weekly
from cofollow.plans.sql import reference_sql
from compare import diff

JOBS = {name: getattr(m, name) for m in (ingest, daily, weekly, graph, reports, history) for name in dir(m) if not name.startswith("_")}
SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name, tmp_path):
    root = f"{data_root}/{folder}"
    job = JOBS[name]
    kwargs = {"out_dir": str(tmp_path)} if "out_dir" in job.__code__.co_varnames else {}
    assert diff(job(spark, root, **kwargs), SQL[name], root) is None
