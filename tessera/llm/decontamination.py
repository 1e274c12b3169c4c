"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.
A capitalised word at the start of a sentence may be a name or not, so each text has
two templates, one for either reading.  Every window of template words is joined by
hash; questions shorter than a window are joined whole.  Windows of one alignment must
agree on their slots: a value in the question stands for one value in the document and
the other way round.  Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import unused_name

WORDS = 8
UNITS = "mm|cm|m|km|g|kg|mg|t|ml|l|s|ms|min|h|hours|minutes|seconds|days|weeks|years|miles|feet|inches|pounds|dollars|euros|cents|percent|degrees"
# The benchmark's windows are broadcast up to this many; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def plain_words(text: Column) -> Column:
    """Words parted by single spaces; a capitalised word gets a leading ^, or ^^ where a sentence may start."""
    joined_numbers = F.regexp_replace(F.replace(text, F.lit("^"), F.lit(" ")), r"(?<=\d)[.,](?=\d)", "")
    names = F.regexp_replace(joined_numbers, r"(?<=[\p{L}\d,] )(?=\p{Lu}\p{Ll})", "^")
    starts = F.regexp_replace(names, r"(?<![\p{L}\p{M}\p{N}^])(?=\p{Lu}\p{Ll})", "^^")
    return F.trim(F.regexp_replace(starts, r"[^\p{L}\p{M}\p{N}^]+", " "))


def template(words: Column) -> Column:
    """``plain_words`` with placeholders, word for word; words with ^^ keep their mark."""
    # Words are only tried from their start, so very long ones take linear time.
    numbers = F.regexp_replace(words, r"(?<![^ ])[^ \d]*+\d[^ ]*", "<number>")
    names = F.regexp_replace(numbers, r"(?<![^ ])\^[^^ ][^ ]*", "<name>")
    return F.regexp_replace(F.lower(names), rf"(?<=<number> )(?:{UNITS})(?= |$)", "<unit>")


def _windows(texts: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """``keys``, n (words of the text), reading, length, at, hash, words and n_plain (words that are no
    placeholders) of every window of ``lengths``.

    A text without a window of some length gives a row for it where ``at`` is NULL."""
    name, number, unit = (F.xxhash64(F.lit(f"<{kind}>")) for kind in ("name", "number", "unit"))
    marked = texts.select(*keys, plain_words(F.col("text")).alias("marked"))
    shaped = marked.select(*keys, F.split(F.lower("marked"), " ").alias("raw"), template(F.col("marked")).alias("shape"))
    # Each word is hashed once for each reading, and windows then by the hashes of their words.
    split = shaped.select(
        *keys, "raw", F.transform(F.split(F.replace("shape", F.lit("^^"), F.lit("")), " "), lambda w: F.xxhash64(w)).alias("shape_0"),
        F.transform(F.split("shape", " "), lambda w: F.when(w.startswith("^^"), name).otherwise(F.xxhash64(w))).alias("shape_1"),
    )
    readings = F.array(*(
        F.struct(F.lit(r).alias("reading"), F.lit(n).alias("length"), F.col(f"shape_{r}").alias("shape")) for n in lengths for r in (0, 1)
    ))
    # Outer, as Spark derives filters for the others that compute the templates once more.
    each = split.select(*keys, "raw", F.inline_outer(readings))
    last = F.size("shape") - F.col("length")
    placed = each.select("*", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))).alias("at"))

    def window_hash(n: int) -> Column:
        words = [F.get("shape", F.col("at") + i) for i in range(n)]
        shape = F.xxhash64("reading", *words)
        if n == WORDS:
            return shape
        # Few words that aren't placeholders say little, so then the values must be the same too.
        literal = reduce(Column.__add__, (F.when(w.isin(name, number, unit), 0).otherwise(1) for w in words))
        return F.when(literal >= 2, shape).otherwise(
            F.xxhash64("reading", *(F.replace(F.get("raw", F.col("at") + i), F.lit("^"), F.lit("")) for i in range(n)))
        )

    hashed = window_hash(lengths[0])
    for n in lengths[1:]:
        hashed = F.when(F.col("length") == n, window_hash(n)).otherwise(hashed)
    # A name inside a sentence is another value than the same word at its start, unless that is read as a name too.
    mark = F.when(F.col("reading") == 0, "^^").otherwise("^")
    # A function with a lambda here would keep this step out of the compiled loop and copy the whole text for each window.
    words = F.array(*(F.replace(F.get("raw", F.col("at") + i), mark, F.lit("")) for i in range(lengths[-1])))
    words = F.slice(words, 1, F.col("length")) if len(lengths) > 1 else words
    n_plain = F.size(F.filter(F.slice("shape", F.col("at") + 1, F.col("length")), lambda w: ~w.isin(name, number, unit)))
    return placed.select(
        *keys, F.size("shape").alias("n"), "reading", "length", "at", hashed.alias("hash"), words.alias("words"), n_plain.alias("n_plain")
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """doc_id, text_hash, item_id and matched_words of documents that hold a question.

    At least ``share`` of the question's words must lie in matching windows of one
    alignment.  Questions of fewer than eight words must match as a whole.  A window or question
    with fewer than two words that are no placeholders must match word for word.  NULL or empty texts match
    nothing.  Repeated rows are reported once; rows with a NULL doc_id are reported
    with it.  Other columns are ignored."""
    questions = benchmark.select("item_id", "text").where(F.length(plain_words(F.col("text"))) > 0).distinct()
    length = F.least(F.size(F.split(plain_words(F.col("text")), " ")), F.lit(WORDS))
    lengths = sorted(r[0] for r in questions.select(length).distinct().collect()) or [WORDS]
    items = _windows(questions, ["item_id"], lengths).where((F.col("length") == F.least("n", F.lit(WORDS))) & F.col("at").isNotNull()).select(
        "item_id", F.col("n").alias("item_words"), F.col("at").alias("item_at"), "hash", F.col("words").alias("item_slots"), "n_plain"
    )
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    found = _windows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), ["doc_id", "text_hash"], lengths).drop("n_plain")
    pairs = F.arrays_zip(F.col("words").alias("d"), F.col("item_slots").alias("q"))
    aligned = (
        found.join(items, "hash").where((F.col("n_plain") >= 2) | (F.col("words") == F.col("item_slots")))
        .groupBy("doc_id", "text_hash", "item_id", "item_words", "reading", "length", (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
    )
    covered = F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(i, i + F.col("length") - 1))))
    one_to_one = (F.size(F.array_distinct("slots.d")) == F.size("slots")) & (F.size(F.array_distinct("slots.q")) == F.size("slots"))
    return (
        aligned.where(one_to_one).withColumn("matched_words", F.size(covered))
        .where(F.col("matched_words") >= share * F.col("item_words"))
        .groupBy("doc_id", "text_hash", "item_id").agg(F.max("matched_words").alias("matched_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs``, all columns, without the texts that hold a benchmark question."""
    text_hash = unused_name(docs, "text_hash")
    found = benchmark_matches(docs, benchmark, share).select(F.col("text_hash").alias(text_hash)).distinct()
    return docs.join(found, F.xxhash64("text") == F.col(text_hash), "left_anti")
