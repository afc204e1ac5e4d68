"""Every query with a DuckDB statement returns the same rows as DuckDB, on the
regular tables and on the small tables with nulls, repeats and repeated keys."""

import pytest

import marquee.operator_jobs as OJ
import marquee.queries as Q
from marquee.statements import STATEMENTS, ORDERED
from tests.conftest import data_dir
from tests.duckdb_compare import duck_rows, rows_equal

SCALES = ("sf0.01", "odd")

# Jobs by name: the functions defined in the two jobs modules (not names they import).
JOBS = {name: fn for module in (Q, OJ) for name, fn in vars(module).items()
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb(spark, name, scale):
    base = data_dir(scale)
    df = JOBS[name](spark, base)
    cols, expected = duck_rows(base, STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    ok, why = rows_equal(got, expected, ordered=name in ORDERED, tol=1e-7)
    assert ok, why
