"""Check that jobs match their reference SQL, where available, and that all handle empty input.

On small tables, single-threaded query planning dominates runtime, so each test runs its jobs
concurrently and reports each one as a subtest.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest

from dewline.cli import get_jobs
from dewline.operators.ordered import BLOCK_ROWS_SETTING
from tests import stated_jobs
from tests.awkward_data import write_edge_case_dataset
from tests.rows import write_dataset


@pytest.fixture
def check_each(subtests):
    def run_concurrently(cases: Iterable, check: Callable) -> None:
        with ThreadPoolExecutor(max_workers=4) as pool:
            for case, future in [(case, pool.submit(check, case)) for case in cases]:
                with subtests.test(str(case)):
                    future.result()

    return run_concurrently


def test_jobs_match_sql_when_hot_keys_are_split(spark, tmp_path, set_conf, check_each):
    data_dir = write_edge_case_dataset(tmp_path)
    set_conf(BLOCK_ROWS_SETTING, 5)
    check_each(stated_jobs.SPLITTING, lambda case: case.check(spark, data_dir))


def test_jobs_handle_empty_tables(spark, tmp_path, check_each):
    data_dir = write_dataset(tmp_path)
    expected_counts = {"ingest_counters": 1, "maintain_tables": 4, "publish_views": 6}
    expected_counts["run_scheduled_service"] = 1
    (tmp_path / "lines").mkdir()

    def check_row_count(name: str) -> None:
        input_dir = (
            str(tmp_path / "lines") if name == "import_line_protocol" else data_dir
        )
        assert len(get_jobs()[name](spark, input_dir).collect()) == expected_counts.get(
            name, 0
        )

    check_each(get_jobs(), check_row_count)
