"""Every job that has a check query (DuckDB SQL) in the library equals it, on the
smallest scale and on the tables with nulls, copies and repeated keys."""

import importlib
import os

import pytest

from compare import assert_same

MODULES = ["sessions", "products", "enrichment", "corrections", "graphs", "streams"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tagstream.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                yield m, name[:-4].lower()


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_equals_check_sql(spark, data_dir, folder, module, job):
    mod = importlib.import_module(f"tagstream.plans.{module}")
    table_dir = os.path.join(data_dir, folder)
    df = getattr(mod, job)(spark, table_dir)
    assert_same(df, table_dir, getattr(mod, f"{job.upper()}_SQL"))
