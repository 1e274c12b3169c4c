"""Frame lines and images: JSON typing, base64 and binary PPM checks.

Lines are parsed in Arrow batches; base64 and image sizes are checked by built-in
expressions.  Pixels are only touched by :mod:`tessera.operators.imaging`.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import bounded_batches

CHECKS = ["ok", "bad_json", "missing_field", "bad_base64", "bad_image"]
IMAGE_EXTENSIONS = r"(?i)\.(jpg|jpeg|png)$"

_FRAME = pa.struct([("timestamp", pa.float64()), ("frame_id", pa.int64()), ("filename", pa.string()), ("data", pa.string())])
_RETURN_TYPE = "timestamp double, frame_id bigint, filename string, data string"
_BASE64 = r"\A[A-Za-z0-9+/]*={0,2}\z"
# Binary PPM header: P6, white space, width, white space, height, white space,
# 255 and exactly one white-space byte.
_PPM_HEADER = r"^(P6\s+([0-9]+)\s+([0-9]+)\s+255\s)"
_HEADER_PROBE_BYTES = 256
_HEADER_PROBE_CHARS = 344  # base64 characters covering the first 258 bytes


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _whole_number(digits: str) -> int | float:
    # Longer numbers fit no bigint, and int() refuses very long ones.
    return int(digits) if len(digits) <= 20 else float(digits)


def parse_frame(line: str | None) -> dict | None:
    """The typed fields of a line that is one complete JSON object, else None.

    A field is None when its key is missing, null or of another JSON type (a number
    written as a string stays None).  Of a repeated key the last counts."""
    try:
        found = json.loads(line or "", parse_constant=_no_constant, parse_int=_whole_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    number, frame_id = found.get("timestamp"), found.get("frame_id")
    out = {
        "timestamp": float(number) if type(number) in (int, float) else None,
        "frame_id": frame_id if type(frame_id) is int and -(2**63) <= frame_id < 2**63 else None,
    }
    for key in ("filename", "data"):
        text = found.get(key)
        # Half of a surrogate pair has no UTF-8 form.
        out[key] = text.encode("utf-8", "replace").decode() if isinstance(text, str) else None
    return out


def with_json_object(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the typed fields when the line is one complete JSON object, else NULL.

    Spark's own JSON functions ignore text after the first value or refuse lines over
    16 MB, so lines are parsed in Arrow batches, which are kept small: a worker holds a
    batch several times, as text, as fields and as pixels."""
    bounded_batches(df.sparkSession)

    @F.arrow_udf(_RETURN_TYPE)
    def parsed(lines: pa.Array) -> pa.Array:
        return pa.array((parse_frame(line.as_py()) for line in lines), _FRAME)

    return df.withColumn(out, parsed(F.col(value)))


def frame_fields(v: Column) -> list[Column]:
    """timestamp, frame_id, filename, data of a parsed line."""
    return [v.getField(name).alias(name) for name in ("timestamp", "frame_id", "filename", "data")]


def is_base64(s: Column) -> Column:
    """Standard base64: the alphabet A-Z a-z 0-9 + /, '=' padding only at the end,
    length a multiple of 4."""
    return s.rlike(_BASE64) & (F.length(s) % 4 == 0)


def base64_head(data: Column) -> Column:
    """The first decoded bytes of a valid base64 string (enough for a PPM header),
    without decoding the rest."""
    return F.unbase64(F.substring(data, 1, _HEADER_PROBE_CHARS))


def base64_length(data: Column) -> Column:
    """Decoded byte count of a valid base64 string, from its length and padding."""
    padding = F.length(data) - F.length(F.rtrim(data, F.lit("=")))
    return (F.length(data) / 4 * 3 - padding).cast("bigint")


def with_ppm_shape(df: DataFrame, head: Column, total_length: Column, whole: Column, out: str) -> DataFrame:
    """Add ``out``: struct(width, height) when the bytes are a binary PPM whose
    pixel bytes are exactly 3 x width x height, else NULL.  ``head`` holds the
    first bytes and ``total_length`` the byte count, so most images are never decoded
    whole; ``whole`` is looked at only where the header is longer than ``head``.  Each step is its own column so the
    generated code stays small."""
    text = F.decode(F.substring(head, 1, _HEADER_PROBE_BYTES), "ISO-8859-1")
    open_header = text.rlike(r"\AP6[\s0-9]*\z")
    read = F.when(open_header, F.decode(whole, "ISO-8859-1")).otherwise(text)
    staged = df.withColumn("_ppm_head", F.regexp_extract(read, _PPM_HEADER, 1)).withColumn("_ppm_len", total_length)
    staged = staged.withColumn("_ppm_size", F.split(F.col("_ppm_head"), r"\s+"))
    staged = staged.withColumn("_ppm_w", F.get(F.col("_ppm_size"), 1).try_cast("int")).withColumn(
        "_ppm_h", F.get(F.col("_ppm_size"), 2).try_cast("int")
    )
    expected = F.length("_ppm_head").cast("bigint") + F.lit(3) * F.col("_ppm_w").cast("bigint") * F.col("_ppm_h").cast("bigint")
    valid = (
        (F.col("_ppm_head") != "") & (F.col("_ppm_w") > 0) & (F.col("_ppm_h") > 0) & (F.col("_ppm_len") == expected)
    )
    shape = F.struct(F.col("_ppm_w").alias("width"), F.col("_ppm_h").alias("height"))
    staged = staged.withColumn(out, F.when(F.col("_ppm_len").isNotNull() & F.coalesce(valid, F.lit(False)), shape))
    return staged.drop("_ppm_head", "_ppm_len", "_ppm_size", "_ppm_w", "_ppm_h")


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def output_name(frame_id: Column, filename: Column) -> Column:
    """'processed_<frame_id>_<base name>': a '../' in the sender's filename cannot
    leave the output folder."""
    return F.concat(F.lit("processed_"), frame_id.cast("string"), F.lit("_"), base_name(filename))
