"""Physical plans: built-in expressions only outside the frame path, and
filters and column selections that reach the Parquet scan."""

import contextlib
import io

import pytest

from tessera import jobs

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    "movie_rating_stats", "genre_rating_stats", "movie_rating_by_gender", "movie_rating_by_age_group",
    "occupation_rating_stats", "yearly_rating_stats", "parse_rating_lines", "parse_movie_lines",
    "rating_ingest_audit", "shop_totals", "orders_by_country", "category_revenue", "best_selling_category",
    "shipping_delay", "customer_metrics", "seller_ranking", "image_folder_scan",
]
# Frame lines of any size are parsed in Arrow batches, never row by row.
ARROW_PARSED = ["parse_frames", "decode_frames", "frame_check_counts", "frame_output_names"]


def plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, root, name):
    text = plan(getattr(jobs, name)(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ARROW_PARSED)
def test_frame_lines_are_parsed_in_arrow_batches(spark, root, name):
    text = plan(getattr(jobs, name)(spark, root))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_year_range_reaches_the_scan(spark, root):
    text = plan(jobs.category_revenue(spark, root))
    assert "GreaterThanOrEqual(purchase_ts," in text and "LessThan(purchase_ts," in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan(jobs.seller_ranking(spark, root))
    assert "ReadSchema: struct<order_id:string,seller_id:string,price:decimal(18,2),freight:decimal(18,2)>" in text


def test_pixels_only_in_arrow_batches(spark, root):
    text = plan(jobs.remove_background(spark, root))
    assert "MapInPandas" in text and "PythonUDF" not in text
