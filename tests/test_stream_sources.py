"""Stream jobs read a table stored as one file or as a folder of part files alike."""

import pytest

from tessera import jobs

CASES = [
    (jobs.movie_stats_stream, ("ratings", "movies")),
    (jobs.rating_lines_stream_ingest, ("text_lines",)),
    (jobs.frame_parse_stream, ("frame_lines",)),
    (jobs.background_removal_stream, ("frame_lines",)),
]


@pytest.mark.parametrize("job, tables", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_folder_table_streams_like_a_single_file(spark, data_dir, scratch, job, tables):
    single = f"{data_dir}/sf0.001"
    for name in tables:
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = job(spark, single).count()
    assert expected > 0
    assert job(spark, scratch).count() == expected


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="ratings.parquet"):
        jobs.movie_stats_stream(spark, scratch)
