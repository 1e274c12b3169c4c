"""Streams equal their batch counterparts, and restarts neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest

from tessera.plans import ingest, ratings
from tessera.sources import read_table
from tessera.streaming import ratings as rating_streams


def split_table(src_file, folder, parts, sort_key):
    """Write a table as ``parts`` Parquet files that appear one by one (written
    under a temporary name, then renamed)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src_file).sort_by(sort_key)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        tmp, final = f"{folder}/.part-{i}.tmp", f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, tmp)
        names.append((tmp, final))
    return names


def publish(names):
    for tmp, final in names:
        os.rename(tmp, final)


def drop_last_commit(out_dir):
    commits = f"{out_dir}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    return last


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rating_ingest_stream_restarts_cleanly(spark, root, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    parts = split_table(f"{root}/text_lines.parquet", src, 3, [("path", "ascending"), ("line_no", "ascending")])
    publish(parts[:2])
    rating_streams.rating_lines_stream_ingest(spark, src, out, max_files_per_trigger=1)
    publish(parts[2:])
    rating_streams.rating_lines_stream_ingest(spark, src, out, max_files_per_trigger=1)
    drop_last_commit(out)  # as if the job died after writing the last batch
    typed = rating_streams.rating_lines_stream_ingest(spark, src, out, max_files_per_trigger=1)
    lines = read_table(spark, root, "text_lines")
    cols = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]
    assert rows(typed, *cols) == rows(ingest.parse_rating_lines(lines), *cols)
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert rows(quarantine, "path", "line_no", "reason") == rows(ingest.rejected_rating_lines(lines), "path", "line_no", "reason")


def test_movie_stats_stream_equals_batch(spark, root, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    publish(split_table(f"{root}/ratings.parquet", src, 3, [("movie_id", "ascending")]))
    movies = read_table(spark, root, "movies")
    rating_streams.movie_stats_stream(spark, src, movies, out, max_files_per_trigger=1)
    drop_last_commit(out)
    stream = rating_streams.movie_stats_stream(spark, src, movies, out, max_files_per_trigger=1)
    batch = ratings.movie_rating_stats(read_table(spark, root, "ratings"), movies)
    got = {r.movie_id: r for r in stream.collect()}
    want = {r.movie_id: r for r in batch.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].n_ratings == w.n_ratings and got[k].title == w.title
        assert got[k].avg_rating == pytest.approx(w.avg_rating, rel=1e-12)


def test_rating_text_files_stream_like_the_batch_reader(spark, scratch):
    from tessera.sources import read_text_lines

    base, out = f"{scratch}/files", f"{scratch}/out"
    folder = f"{base}/ratings"
    os.makedirs(folder)
    # Made-up rating files, written elsewhere and moved in so each appears whole.
    contents = []
    for f in range(3):
        text = "\n".join(["user::movie::rating::ts"] + [f"{i}::{f}::{(i % 10) / 2}::{i}\r" for i in range(1, 400)] + ["7::x::1"])
        contents.append((f"{scratch}/.r{f}.txt", f"{folder}/r{f}.txt", text))
    for tmp, final, text in contents[:2]:
        with open(tmp, "w", newline="") as fh:
            fh.write(text)
        os.rename(tmp, final)
    rating_streams.rating_files_stream_ingest(spark, folder, out, base, max_files_per_trigger=1)
    tmp, final, text = contents[2]
    with open(tmp, "w", newline="") as fh:
        fh.write(text)
    os.rename(tmp, final)
    typed = rating_streams.rating_files_stream_ingest(spark, folder, out, base, max_files_per_trigger=1)
    lines = read_text_lines(spark, folder, base=base)
    cols = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]
    assert rows(typed, *cols) == rows(ingest.parse_rating_lines(lines), *cols)
    assert typed.count() == 3 * 399
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert rows(quarantine, "path", "line_no", "reason") == [(f"ratings/r{f}.txt", 401, "bad_number") for f in range(3)]
