"""Jobs over the tables of one data folder; each takes the session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import new_run_dir

from . import bpe, decontamination, filter_audit, language, language_model, licenses, near_duplicates, packing, passages, phrases, quality, toxicity, warc
from .samples import fold
from .texts import stored


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    grammar = toxicity.fit_grammar(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, grammar, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, then read every record back through the index."""
    folder = new_run_dir(spark, "warc")
    index = warc.write_archives(_table(spark, sf_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    return bpe.digest_documents(_table(spark, sf_dir, "documents"), word_tokenizer(), ["doc_id"])


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document says about its licence."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"), ["doc_id"])


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the base and the adaptive rules."""
    # A few numbers per text, stored so that no text is measured again for the limits.
    measured = stored(quality.with_measures(_table(spark, sf_dir, "documents"), ["doc_id", "lang", "source"]), "quality")
    judged = quality.judge(measured)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, possibly with other numbers or names."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    net = language.fit_language_model(docs.where(~held_out).select("text", "lang"))
    return language.identify_language(docs, net, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that stood in an earlier place, and how many words went."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def score_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document; a tenth of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    scored = language_model.score_texts(docs.withColumn("held_out", held_out), ~held_out, tokenizer, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of every language whose words hold together most firmly."""
    return phrases.find_collocations(_table(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), word_tokenizer(), ["doc_id"])


def audit_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove in each order in which they can be applied."""
    return filter_audit.audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
