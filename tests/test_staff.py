"""Additional staff reports against their SQL statements."""

from __future__ import annotations

import pytest
from sql_rows import assert_same_rows, duck_rows

from stellate.plans import staff

CASES = [
    (staff.salary_band_violations, staff.SALARY_BAND_VIOLATIONS_SQL),
    (staff.dependents_per_department, staff.DEPENDENTS_PER_DEPARTMENT_SQL),
    (staff.hires_by_department_year, staff.HIRES_BY_DEPARTMENT_YEAR_SQL),
    (staff.team_pay_by_manager_title, staff.TEAM_PAY_BY_MANAGER_TITLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d).collect(), duck_rows(d, sql))
