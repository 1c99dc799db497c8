"""Every job with check SQL gives the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from tradegraph.jobs import distributions, exports, market, network, results, series, summaries, trading, valuation

MODULES = [network, market, distributions, series, results, exports, trading, summaries, valuation]


def checked_jobs():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper():
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    out.append(pytest.param(module, job, id=job))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", checked_jobs())
def test_job_matches_sql(spark, module, job, scale):
    root = data_root(scale)
    df = getattr(module, job)(spark, root)
    assert_same_rows(df, root, getattr(module, job.upper() + "_SQL"))
