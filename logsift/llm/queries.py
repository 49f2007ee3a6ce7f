"""The corpus operators over the tables of one folder, with production parameters.

Every function takes the session and a folder that holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as ``<name>.parquet``. Tokenizer files come from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.decontamination import find_benchmark_passages
from logsift.llm.encoding import tokenizer_file
from logsift.llm.languages import identify_languages
from logsift.llm.license_scan import find_licences
from logsift.llm.line_chunks import drop_repeated_chunks
from logsift.llm.packing import pack
from logsift.llm.quality_model import classify_quality
from logsift.llm.quality_rules import judge_quality
from logsift.llm.simhash import near_duplicates
from logsift.llm.tables import documents, held_out, table
from logsift.llm.token_counts import count_tokens, model_vocabulary
from logsift.llm.token_store import read_tokens, token_digests, write_tokens
from logsift.llm.url_rules import judge_urls
from logsift.sources.storage import shared_scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
UNIGRAM_PIECES = "piece_bpe_32k.model"

#: Site sections that were decided by hand.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text signals and whether the certified rules keep it."""
    return judge_quality(documents(spark, root), table(spark, root, "labels"))


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a new token store, and digest what is read back from it."""
    path = shared_scratch(spark, "token-store")
    write_tokens(documents(spark, root), path, tokenizer_file(WORD_TOKENIZER), end_id=1)
    return token_digests(read_tokens(spark, path))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the matching tiles."""
    return find_benchmark_passages(documents(spark, root), table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL, allowed or blocked by the given rules or by mined ones."""
    return judge_urls(table(spark, root, "pages"), table(spark, root, "labels"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return pack(documents(spark, root), tokenizer_file(BYTE_TOKENIZER), capacity=2048, end_id=0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the group of near duplicates it belongs to."""
    found = near_duplicates(documents(spark, root), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with their families."""
    return find_licences(documents(spark, root))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with only the first copy of each passage that repeats."""
    return drop_repeated_chunks(documents(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of unigram tokens."""
    return count_tokens(documents(spark, root), model_vocabulary(UNIGRAM_PIECES))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether no model could learn from its label."""
    scored = classify_quality(documents(spark, root), table(spark, root, "labels"), metadata_column="n_chars")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language as its text tells it, and whether no model could learn from its label."""
    found = identify_languages(documents(spark, root))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
