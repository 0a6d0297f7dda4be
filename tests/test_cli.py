"""The command-line runner finds the jobs and writes results."""

import os

from quarry.cli import jobs, main
from tests.conftest import data_dir


def test_runner_lists_jobs_and_writes_output(spark, scratch):
    found = jobs()
    assert {"top_items", "degrees_of_separation", "trending_hashtags", "expense_reports"} <= set(found)
    assert "read_sink" not in found
    out = os.path.join(scratch, "top")
    main(["top_items", data_dir("sf0.001"), "--output", out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert 0 < len(rows) <= 10


def test_runner_passes_typed_parameters(spark, scratch):
    from quarry.plans.ratings import top_items
    from quarry.cli import job_params

    assert job_params(top_items, ["k=3"]) == {"k": 3}
    out = os.path.join(scratch, "top3")
    main(["top_items", data_dir("sf0.001"), "--param", "k=3", "--output", out])
    assert spark.read.parquet(out).count() == 3
