"""Pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Each stage's
output is materialized as Parquet on shared storage, so losing an executor only requires recomputing the current
stage.

Every stage accepts text of any length and returns an empty DataFrame for empty input. Extra columns pass through
unchanged, regardless of name, unless a stage documents that it overwrites them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, size

from reelmart.llm.bpe import BytePairTokenizer, encode
from reelmart.llm.corpus import read_table
from reelmart.llm.decontamination import Benchmark
from reelmart.llm.language import LanguageModel, filter_by_language_score
from reelmart.llm.pii import redact
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.vocabularies import BYTE_RANKS_FILE, resolve_tokenizer_path
from reelmart.sources.files import TemporaryFolder
from reelmart.sources.scratch import materialize, scratch_path, scratch_scope


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in which at least half of the words belong to one language known to the model.

    Documents whose text is null, empty or has no letters are dropped. A null ``lang`` only excludes a row from
    training; if every ``lang`` is null, all documents containing a letter are kept. Duplicate rows are either
    all kept or all dropped.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID (nulls last) in each SimHash group.

    Exact duplicates are reduced to one row, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including all duplicates. Null and empty texts are kept."""
    return Benchmark(read_table(spark, data_dir, "benchmark")).remove_from(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return docs.withColumn("text", redact("text")).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids`` and ``n_tokens``. All rows are kept; null or empty text yields no tokens."""
    tokenizer = BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    encoded = docs.withColumn("token_ids", encode("text", tokenizer))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask_personal_data),
    ("byte_bpe_encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``data_dir``, deleting each stage's output once the next is written."""
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, scratch_path(spark, name))
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, data_dir), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
