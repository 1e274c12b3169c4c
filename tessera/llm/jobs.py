"""One entry point per operator: ``job(spark, table_root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import chat_snapshots, collocations, context_trees, decontamination, line_runs, near_duplicates, packing, repeated_bytes, source_mix, token_alignment, top_products, toxicity, url_rules

# Example policy: host, path prefix, verdict.
URL_POLICY = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The packing vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by the longest rule that fits it."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_POLICY)


def chat_rendering(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the conversations that no longer logged one continues."""
    return chat_snapshots.render_conversations(_table(spark, root, "conversations"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fifth."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), size=3, percent=85)


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    return line_runs.drop_repeated_runs(_table(spark, root, "documents")).select("doc_id", "text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return decontamination.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest whole-number product for every hundredth one."""
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(1024 * x.cast("double"))).cast("double")
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", finite).alias("vector"))
    found = top_products.top_products(vectors.where("id % 100 = 0"), vectors)
    return found.withColumn("score", F.col("score").cast("long"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur twice."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, root, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model that didn't see the held-out fifth."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return context_trees.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of each document."""
    return source_mix.mix_shares(_table(spark, root, "documents")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most tightly bound phrases of two to four words in every language."""
    return collocations.collocations(_table(spark, root, "documents"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.alignment_statistics(_table(spark, root, "documents"), *files)
