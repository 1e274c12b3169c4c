"""One entry point per analysis: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Jobs that
write files (reports, images, streaming tables) put them in a fresh run folder
under ``spark.checkpoint.dir`` and return a DataFrame read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import frames, ingest, ratings, reports, segments, shop, shop_insights, shop_load, shop_notebook
from tessera.streaming import frames as frame_streams
from tessera.streaming import ratings as rating_streams
from tessera.session import run_dir
from tessera.sources.tables import read_table, stream_source


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Ratings over typed tables --------------------------------------------------

def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_rating_stats(*_t(spark, root, "ratings", "movies"))


def movie_rating_stats_known_only(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_rating_stats_known_only(*_t(spark, root, "ratings", "movies"))


def top_rated_movie(spark: SparkSession, root: str) -> DataFrame:
    return ratings.top_rated_movie(*_t(spark, root, "ratings", "movies"))


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    return ratings.top_rated_movies(*_t(spark, root, "ratings", "movies"))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.genre_rating_stats(*_t(spark, root, "ratings", "movies"))


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_genres(*_t(spark, root, "movies"))


def user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ratings.user_cohorts(*_t(spark, root, "users"))


def movie_rating_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_rating_by_gender(*_t(spark, root, "ratings", "users", "movies"))


def movie_rating_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_rating_by_age_group(*_t(spark, root, "ratings", "users", "movies"))


def occupation_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.occupation_rating_stats(*_t(spark, root, "ratings", "users", "occupations"))


def occupation_gender_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.occupation_gender_rating_stats(*_t(spark, root, "ratings", "users", "occupations"))


def gender_age_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.gender_age_rating_stats(*_t(spark, root, "ratings", "users"))


def yearly_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.yearly_rating_stats(*_t(spark, root, "ratings"))


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.user_rating_stats(*_t(spark, root, "ratings"))


def genre_rating_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return ratings.genre_rating_by_gender(*_t(spark, root, "ratings", "users", "movies"))


def genre_rating_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return ratings.genre_rating_by_age_group(*_t(spark, root, "ratings", "users", "movies"))


def yearly_genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.yearly_genre_rating_stats(*_t(spark, root, "ratings", "movies"))


def top_rated_movie_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return ratings.top_rated_movie_per_genre(*_t(spark, root, "ratings", "movies"))


def ratings_without_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_without_dimension(*_t(spark, root, "ratings", "movies", "users"))


# Ingest of raw text lines ---------------------------------------------------

def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_rating_lines(*_t(spark, root, "text_lines"))


def rejected_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected_rating_lines(*_t(spark, root, "text_lines"))


def strict_rating_parse(spark: SparkSession, root: str) -> DataFrame:
    """All rating lines are checked before the first row is returned."""
    return ingest.write_strict_ratings(*_t(spark, root, "text_lines"), run_dir(spark, "strict_rating_parse"))


def parse_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_movie_lines(*_t(spark, root, "text_lines"))


def parse_user_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_user_lines(*_t(spark, root, "text_lines"))


def parse_occupation_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_occupation_lines(*_t(spark, root, "text_lines"))


def rating_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rating_file_audit(*_t(spark, root, "text_lines"))


def rating_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rating_ingest_audit(*_t(spark, root, "text_lines"))


# Shop ----------------------------------------------------------------------

def shop_totals(spark: SparkSession, root: str) -> DataFrame:
    return shop.shop_totals(*_t(spark, root, "customers", "order_lines"))


def orders_by_country(spark: SparkSession, root: str) -> DataFrame:
    return shop.orders_by_country(*_t(spark, root, "purchases", "customers"))


def orders_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    return shop.orders_by_year_month(*_t(spark, root, "purchases"))


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return shop.review_score_distribution(*_t(spark, root, "reviews"))


def review_score_flags(spark: SparkSession, root: str) -> DataFrame:
    return shop.review_score_flags(*_t(spark, root, "reviews"))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.category_revenue(*_t(spark, root, "order_lines", "purchases", "products"))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.monthly_category_revenue(*_t(spark, root, "order_lines", "purchases", "products"))


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return shop.category_review_scores(*_t(spark, root, "order_lines", "reviews", "products"))


def best_selling_category(spark: SparkSession, root: str) -> DataFrame:
    return shop.best_selling_category(*_t(spark, root, "order_lines", "reviews", "products"))


def best_selling_product(spark: SparkSession, root: str) -> DataFrame:
    return shop.best_selling_product(*_t(spark, root, "order_lines", "reviews"))


def seller_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return shop.seller_review_scores(*_t(spark, root, "order_lines", "reviews"))


def shipping_delay(spark: SparkSession, root: str) -> DataFrame:
    return shop.shipping_delay(*_t(spark, root, "order_lines", "purchases"))


def seller_shipping_performance(spark: SparkSession, root: str) -> DataFrame:
    return shop.seller_shipping_performance(*_t(spark, root, "order_lines", "purchases"))


def late_shipping_by_month(spark: SparkSession, root: str) -> DataFrame:
    return shop.late_shipping_by_month(*_t(spark, root, "order_lines", "purchases"))


def review_score_by_shipping_status(spark: SparkSession, root: str) -> DataFrame:
    return shop.review_score_by_shipping_status(*_t(spark, root, "order_lines", "purchases", "reviews"))


def seller_ranking(spark: SparkSession, root: str) -> DataFrame:
    return shop.seller_ranking(*_t(spark, root, "order_lines"))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return shop.top_sellers(*_t(spark, root, "order_lines"))


def seller_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.seller_category_revenue(*_t(spark, root, "order_lines", "products"))


def order_values(spark: SparkSession, root: str) -> DataFrame:
    return shop.order_values(*_t(spark, root, "order_lines"))


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.country_revenue(*_t(spark, root, "order_lines", "purchases", "customers"))


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.yearly_revenue(*_t(spark, root, "order_lines", "purchases"))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return shop.customers_by_country(*_t(spark, root, "customers", "purchases"))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    return shop.orders_without_items(*_t(spark, root, "purchases", "order_lines"))


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_metrics(*_t(spark, root, "purchases", "order_lines"))


def customer_value_cuts(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_value_cuts(*_t(spark, root, "purchases", "order_lines"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(*_t(spark, root, "purchases", "order_lines"))


def customer_segments_exact(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments_exact(*_t(spark, root, "purchases", "order_lines"))


def customer_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segment_counts(*_t(spark, root, "purchases", "order_lines"))


def customer_segments_by_country(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments_by_country(*_t(spark, root, "purchases", "order_lines", "customers"))


# Frames --------------------------------------------------------------------

def parse_frames(spark: SparkSession, root: str) -> DataFrame:
    return frames.parse_frames(*_t(spark, root, "frame_lines"))


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    return frames.decode_frames(*_t(spark, root, "frame_lines"))


def frame_check_counts(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_check_counts(*_t(spark, root, "frame_lines"))


def frame_background_standin(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_background_standin(*_t(spark, root, "frame_lines"))


def remove_background(spark: SparkSession, root: str) -> DataFrame:
    return frames.remove_background(*_t(spark, root, "frame_lines"))


def frame_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_status_counts(*_t(spark, root, "frame_lines"))


def frame_output_names(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_output_names(*_t(spark, root, "frame_lines"))


def frame_camera_sessions(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_camera_sessions(*_t(spark, root, "frame_lines"))


def frame_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_late_arrivals(*_t(spark, root, "frame_lines"))


def image_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    return frames.image_folder_scan(*_t(spark, root, "image_files"))


def pack_frames(spark: SparkSession, root: str) -> DataFrame:
    """Packs the image folder and writes the JSON lines to a run folder."""
    out = run_dir(spark, "pack_frames")
    packed = frames.pack_frames(*_t(spark, root, "image_files"))
    packed.select("frame_id", "filename", "data", "line").write.parquet(f"{out}/frames")
    written = spark.read.parquet(f"{out}/frames")
    written.select("line").write.text(f"{out}/lines")
    return written.select("frame_id", "filename", "data")


def background_removal_batch(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "background_removal_batch")
    return frames.background_removal_batch(read_table(spark, root, "frame_lines"), out).select(*frames.STATUS_COLUMNS)


# Whole report jobs over raw text lines ---------------------------------------

def _report(spark: SparkSession, root: str, build, key: str, name: str) -> DataFrame:
    """Run a report job; the parsed lines are kept for the report and its
    left-out counts, so the raw text is tokenised once."""
    lines = read_table(spark, root, "text_lines")
    parsed = reports.keep_parsed(lines)
    try:
        return reports.write_report_job(build(lines), lines, key, run_dir(spark, name))
    finally:
        for df in parsed:
            df.unpersist()


def movie_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.movie_rating_report, "movie_id", "movie_rating_report")


def genre_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.genre_rating_report, "genre", "genre_rating_report")


def gender_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.gender_rating_report, "movie_id", "gender_rating_report")


def age_group_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.age_group_rating_report, "movie_id", "age_group_rating_report")


def occupation_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.occupation_rating_report, "occupation_id", "occupation_rating_report")


def yearly_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, reports.yearly_rating_report, "year", "yearly_rating_report")


def rating_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_report_lines(*_t(spark, root, "ratings", "movies", "users", "occupations"))


# Shop load and notebook ------------------------------------------------------

SHOP_TABLES = ("customers", "products", "purchases", "order_lines", "reviews")


def shop_tables_load(spark: SparkSession, root: str) -> DataFrame:
    return shop_load.load_shop_tables(*_t(spark, root, *SHOP_TABLES), run_dir(spark, "shop_tables_load"))


def shop_analysis_notebook(spark: SparkSession, root: str) -> DataFrame:
    return shop_notebook.shop_analysis_notebook(*_t(spark, root, *SHOP_TABLES), run_dir(spark, "shop_analysis_notebook"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return shop_insights.customer_retention(*_t(spark, root, "purchases"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return shop_insights.products_bought_together(*_t(spark, root, "order_lines"))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return shop_insights.complaint_words(*_t(spark, root, "reviews"))


# Streaming jobs ---------------------------------------------------------------

def rating_lines_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    source, glob = stream_source(spark, root, "text_lines")
    return rating_streams.rating_lines_stream_ingest(spark, source, run_dir(spark, "rating_lines_stream_ingest"), glob=glob)


def movie_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    source, glob = stream_source(spark, root, "ratings")
    return rating_streams.movie_stats_stream(
        spark, source, read_table(spark, root, "movies"), run_dir(spark, "movie_stats_stream"), glob=glob
    )


def frame_parse_stream(spark: SparkSession, root: str) -> DataFrame:
    source, glob = stream_source(spark, root, "frame_lines")
    return frame_streams.frame_parse_stream(spark, source, run_dir(spark, "frame_parse_stream"), glob=glob)


def background_removal_stream(spark: SparkSession, root: str) -> DataFrame:
    source, glob = stream_source(spark, root, "frame_lines")
    return frame_streams.background_removal_stream(spark, source, run_dir(spark, "background_removal_stream"), glob=glob)


def camera_folder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Packs the image folder into text files of frame lines and streams these."""
    out = run_dir(spark, "camera_folder_stream")
    frames.pack_frames(*_t(spark, root, "image_files")).select("line").write.text(f"{out}/lines")
    return frame_streams.camera_text_stream(spark, f"{out}/lines", f"{out}/stream")
