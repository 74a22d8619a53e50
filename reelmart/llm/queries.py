"""Queries that run the corpus operators on the tables in a data directory and return compact summaries."""

from datetime import datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    nvl2,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from reelmart.llm import bpe, pii, simhash, warc
from reelmart.llm.corpus import read_table, encode_utf8
from reelmart.llm.decontamination import Benchmark
from reelmart.llm.language import LanguageModel
from reelmart.llm.quality import evaluate_quality
from reelmart.llm.repeats import remove_repeats
from reelmart.llm.sharding import assign_shards, build_content_key
from reelmart.llm.text_measures import PieceVocabulary, RankVocabulary
from reelmart.llm.token_counts import count_tokens, recount_after_edits
from reelmart.llm.vocabularies import (
    BYTE_RANKS_FILE,
    MULTILINGUAL_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from reelmart.llm.warc_writer import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, write_archives
from reelmart.sources.inputs import AS_OF_DATE
from reelmart.sources.scratch import materialize, scratch_path, scratch_scope

N_SHARDS = 8
N_FOLDS = 5


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings and summarise the result for each document."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep_first=False,
    )
    n_bytes = length(encode_utf8("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth of the documents (``held_out``) excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    model = LanguageModel.fit(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").cast("long").alias("n_language_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, counting one separator byte per document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        build_content_key("text", "doc_id").alias("key"),
    )
    sharded = assign_shards(docs, col("key"), col("size"), N_SHARDS)
    return sharded.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility under two public vocabularies and filter result."""
    vocabularies = {
        "pieces": PieceVocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
        "bytes": RankVocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)),
    }
    return evaluate_quality(read_table(spark, data_dir, "documents"), vocabularies)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    tokenizer = bpe.BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.encode("text", tokenizer, packed=True).alias("ids")
    ).select(
        "doc_id",
        (length("ids") / bpe.PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    flagged = Benchmark(read_table(spark, data_dir, "benchmark")).flag(
        read_table(spark, data_dir, "documents")
    )
    return flagged.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to whole-file gzip archives, make them seekable and read them back via the sidecar indexes."""
    seekable_dir = scratch_path(spark, "seekable")
    with scratch_scope(spark):
        monolithic_dir = scratch_path(spark, "monolithic")
        captured_at = datetime.combine(AS_OF_DATE, time(), timezone.utc)
        write_archives(
            read_table(spark, data_dir, "pages"), monolithic_dir, captured_at
        )
        if (
            failure := warc.normalise_archives(spark, monolithic_dir, seekable_dir)
            .where(isnotnull("error"))
            .first()
        ):
            raise OSError(f"{failure.source}: {failure.error}")

    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_length = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, seekable_dir)).select(
        headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_revisit, declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII redaction, without re-encoding the full text."""
    tokenizer = bpe.BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    docs = read_table(spark, data_dir, "documents")
    with_counts = docs.select(
        "doc_id", "text", count_tokens("text", tokenizer).alias("counted")
    )
    materialized = materialize(with_counts.select("doc_id", "text", "counted.*"))

    recount_input = when(size("edits") > 0, struct("text", "tree", "edits"))
    with_edits = materialized.withColumn(
        "edits", pii.build_redaction_edits("text")
    ).withColumn("to_edit", recount_input)
    recount = recount_after_edits(
        col("to_edit.text"), col("to_edit.tree"), col("to_edit.edits"), tokenizer
    )
    return with_edits.withColumn("recounted", recount).select(
        "doc_id",
        "n_tokens",
        coalesce(array_size("to_edit.edits"), lit(0)).cast("long").alias("n_edits"),
        nvl2("to_edit", "recounted.n_tokens", "n_tokens").alias("n_tokens_after_edits"),
        "recounted.n_reencoded_chars",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the unobfuscated spans, plus a list of all spans."""
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.personal_data("text").alias("found")
    )
    plain_spans = F.filter("found", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        digest,
        format_spans(col("found")).alias("spans"),
    )
