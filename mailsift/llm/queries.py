"""The operators of this package over a folder of Parquet tables."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import alignment, decontaminate, language, lattice, licenses, mixing, ngram_join, quality, token_counts, token_files, toxicity, vector_codes
from mailsift.llm.text import stored
from mailsift.llm.vocabulary import load_vocabulary
from mailsift.sources.files import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "first_finish"
    )


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality figures, failure bits and verdict."""
    entries = quality.ledger(_table(spark, tables_dir, "documents"))
    return entries.select("*", (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, teaches nothing."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    detect = language.detector(language.learn(documents.filter(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), detect("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    question, answer = decontaminate.question_and_answer(F.col("text"))
    items = _table(spark, tables_dir, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))
    return decontaminate.leaks(_table(spark, tables_dir, "documents"), items)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85% alike."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), load_vocabulary())


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them, by a checksum of the id, teaches nothing."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = lattice.score_documents(documents, ~held_out, load_vocabulary())
    return scores.withColumn("held_out", held_out)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by a checksum of the id, teaches nothing."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn(documents, _table(spark, tables_dir, "labels").filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity.scorer(model)("text").alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.word"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return licenses.scan(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices")).alias("labels"),
        "score",
    )


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding with its error, and the error summed over its label."""
    codes, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (
        codes.alias("c")
        .join(totals.alias("t"), F.col("c.label").eqNullSafe(F.col("t.label")))
        .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token files of the corpus, and their checksum, read back from the files."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), folder)
    return token_files.read_tokens(spark, folder, lambda tokens: zlib.crc32(tokens.astype("<u4"))).withColumnRenamed("summary", "ids_crc32")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, with a checksum of the groups that they form."""
    aligned = alignment.align(_table(spark, tables_dir, "documents"))
    checksum = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select(*alignment.NAMES, checksum.alias("groups_sha256"))
