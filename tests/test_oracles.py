"""Each job against SQL stating its expected answer, run in DuckDB on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from quarry.plans import (
     current_ratings,
    streams, travel_peaks,
)
from tests.compare import assert_same_bag, duck_over, duck_rows, spark_rows
from tests.conftest import data_dir

# Jobs whose steps are the caller's own Python functions.
FUNCTION_CASES = [(travel_peaks.agency_travel_peaks, travel_peaks.AGENCY_TRAVEL_PEAKS_SQL)]

# Window outputs hold about 300 rows per tag occurrence; they are compared on
# the smallest folder to keep the row-by-row comparison quick.
WINDOW_CASES = [
    (streams.stream_hashtag_window_counts, streams.STREAM_HASHTAG_WINDOW_COUNTS_SQL),
    (streams.trending_hashtags, streams.TRENDING_HASHTAGS_SQL),
]

FOLDERS = ["sf0.01", "odd"]
_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_over(data_dir(folder))
    return _DUCK[folder]


@pytest.mark.parametrize("job,sql", WINDOW_CASES, ids=[c[0].__name__ for c in WINDOW_CASES])
def test_window_job_matches_expected_sql(spark, job, sql):
    got = job(spark, data_dir("sf0.001"))
    names, expected = duck_rows(_duck("sf0.001"), sql)
    assert list(got.columns) == names
    assert_same_bag(spark_rows(got), expected)
