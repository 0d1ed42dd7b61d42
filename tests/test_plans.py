"""Plan shape: no Python in the hot path, filters and pruning reach the scans."""

import pytest

from lodestar.plans import listings, projects

QUERIES = [
    projects.current_projects,
    projects.project_outliers_fixed_centres,
    projects.export_quality_summary,
    listings.decode_listings,
    listings.check_listing_messages,
    listings.latest_listing_versions,
    listings.late_listing_records,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_current_projects_aggregate_is_hash_based_with_partial_step(spark, data_root):
    from lodestar.operators.projects import current_projects
    from lodestar.sources.project_exports import parse_export_lines

    lines = spark.read.parquet(f"{data_root}/sf0.001/project_export_lines.parquet")
    text = plan_text(current_projects(parse_export_lines(lines)))
    assert "SortAggregate" not in text
    assert "partial_max_by" in text


def test_distances_within_clusters_are_computed_once(spark, data_root):
    """Statistics and scores read them from a table; no filter or join works them out again from the features."""
    text = plan_text(projects.project_outliers_within_cluster(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<projectid:bigint,cluster:int,distance:double>" in text
    assert "labor_actual" not in text


def test_listing_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(listings.late_listing_records(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text


PARSING = [
    listings.decode_listings,
    listings.listing_quarantine,
    listings.latest_listing_versions,
    listings.approx_distinct_listings_per_feed,
    listings.decode_listings_strict,
]


@pytest.mark.parametrize("query", PARSING, ids=lambda q: q.__name__)
def test_each_payload_is_parsed_once(spark, data_root, query):
    assert plan_text(query(spark, f"{data_root}/sf0.001")).count("from_json") == 1
