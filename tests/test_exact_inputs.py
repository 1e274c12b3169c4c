"""Unusual but valid inputs, with results written by hand."""

import base64
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.numeric import utc_year
from tessera.functions.parsing import middle_text
from tessera.sources import read_shop_export, read_text_lines


def line(data: bytes | str, **more) -> str:
    text = data if isinstance(data, str) else base64.b64encode(data).decode()
    return json.dumps({"timestamp": 1.5, "frame_id": 1, "filename": "a.ppm", "data": text, **more})


@pytest.mark.parametrize("text, title", [
    ("1,\tHeat,\tDrama", "Heat"), ("2::Heat:::Drama", "Heat"), ("3,A, B,Drama", "A, B"), ("4,A B\u0085C,Drama", "A B\u0085C"), ("5,Heat", ""),
])
def test_titles_lie_between_first_and_last_delimiter(spark, text, title):
    assert spark.createDataFrame([(text,)], "t string").select(middle_text(F.col("t"))).first()[0] == title


def test_years_of_any_number_of_seconds(spark):
    seconds = [0, -1, 1_704_067_199, 1_704_067_200, 12_622_780_800 * 1000, None]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(seconds)], "i int, s long").orderBy("i")
    assert [r[0] for r in rows.select(utc_year(F.col("s"))).collect()] == [1970, 1969, 2023, 2024, 401_970, None]


def test_paths_below_a_repeated_folder_name(spark, scratch):
    base = f"{scratch}/data/in/data"
    spark.createDataFrame([("a",)], "value string").write.text(f"{base}/ratings")
    assert read_text_lines(spark, base, base).first().path.startswith("ratings/")


def test_exports_with_quoted_line_breaks_and_missing_columns(spark, scratch):
    with open(f"{scratch}/reviews.csv", "w") as f:
        f.write('Review_ID;Order_ID;Review_Score;Review_Comment_Message\nr;o;5;"two\nlines, ""quoted"""\n')
    found = read_shop_export(spark, f"{scratch}/reviews.csv", "reviews").collect()
    assert [(r.order_id, r.comment) for r in found] == [("o", 'two\nlines, "quoted"')]
    with pytest.raises(ValueError, match="Customer_Trx_ID"):
        read_shop_export(spark, f"{scratch}/reviews.csv", "purchases")
