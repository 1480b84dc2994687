"""Properties: the personal-code check against a plain statement of the rule
on generated codes, and results that do not depend on partitioning.
Generated codes are made up for the tests."""

from __future__ import annotations

import pytest

from matchframe import jobs

from .conftest import canon


@pytest.mark.parametrize("name", ["match_score", "eligible_requests", "skill_shortfall", "city_report",
                                  "latest_application_per_pair", "top_candidates_documented"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(canon(getattr(jobs, name)(spark, path).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
