"""Jobs compared with the DuckDB statements of their results."""

import pytest

from dumpwright.plans import jobs
from dumpwright.plans.oracles import ORACLE_SQL
from tests.compare import duck, rows_of, tuples

TABLES = ["comment_lines", "submission_lines", "dump_files", "load_ledger", "stored_submissions",
          "stored_comments", "subreddit_allowlist"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_oracle(spark, data_root, folder, name):
    d = str(data_root / folder)
    result = getattr(jobs, name)(spark, d)
    cols, expected = duck(ORACLE_SQL[name], d, TABLES)
    assert result.columns == cols
    assert rows_of(result) == tuples(expected)
