"""Reports that run each operator on the tables in a data directory with production settings.

Large outputs are replaced by checksums so that results are easy to compare between runs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.corpus import read_corpus_table, read_documents, text_or_empty
from cinefold.llm.decontamination import flag_contaminated
from cinefold.llm.language import identify_languages, train_language_tagger
from cinefold.llm.lines import dedupe_lines
from cinefold.llm.packing import pack_pieces
from cinefold.llm.periodic_runs import collapse_runs, max_exponent_run
from cinefold.llm.personal_data import PII_TYPES, find_personal_data
from cinefold.llm.quality import host_and_path, score_quality
from cinefold.llm.sharding import shard_documents
from cinefold.llm.simhash import find_near_duplicates
from cinefold.llm.spellings import count_words, group_spellings
from cinefold.llm.substrings import dedupe_substrings
from cinefold.llm.token_counts import count_tokens
from cinefold.llm.tokens import default_tokenizer_file, tokenize_into_pieces

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 24
TOKEN_LIMIT = 512
LATIN_WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"

_HTML_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|$)|<[^<>]*>"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and checksum each document's plain PII spans, and list all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span.kind == kind)).cast("long")

    pii_df = find_personal_data(read_documents(spark, data_dir))
    return pii_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        F.sha2(format_spans(F.col("plain")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which item of the `benchmark` table, if any, each document contains."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, using `source` as the host level and `lang` as the path level."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return score_quality(
        read_documents(spark, data_dir), labels_df, [F.col("source"), F.col("lang")]
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page by text, host and path, with a classifier trained on the documents."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    text = F.regexp_replace("html", _HTML_MARKUP_PATTERN, " ").alias("text")
    scores_df = score_quality(
        pages_df.select(F.col("page_id").alias("doc_id"), "url", text),
        read_corpus_table(spark, data_dir, "labels"),
        host_and_path(F.col("url")),
        labelled_docs=read_documents(spark, data_dir),
    )
    return scores_df.withColumnRenamed("doc_id", "page_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and checksum the rest."""
    deduped_df = dedupe_substrings(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum of its token ids."""
    tokenizer_path = tokenizer_file or default_tokenizer_file()
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed_df, SEQUENCE_TOKENS, ties=["doc_id", "piece", "ids_crc32"]
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return packing_plan(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a deterministic 25% from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_language_tagger(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedupe_lines(read_documents(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    return shard_documents(
        read_documents(spark, data_dir), NUM_SHARDS, payload=checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fold_ascii(word: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def latin_spellings(docs: DataFrame) -> DataFrame:
    """Group the spelling variants of words written in Latin-1 letters."""
    return group_spellings(count_words(docs, LATIN_WORD_PATTERN, fold_ascii))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words in the corpus, each with the more frequent spelling one edit away."""
    return latin_spellings(read_documents(spark, data_dir))


def run_summary(docs: DataFrame) -> DataFrame:
    """Return each text's run count, highest-exponent run, and run and collapsed-text checksums."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    top_run = F.col("tightest")
    exponent_milli = F.call_function("div", 1000 * top_run.length, top_run.period)
    collapsed_df = collapse_runs(docs).withColumn(
        "tightest", max_exponent_run(F.col("runs"))
    )
    return collapsed_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "tightest.*",
        exponent_milli.alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the consecutively repeated word sequences in each document."""
    return run_summary(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts_df = count_tokens(read_documents(spark, data_dir), default_tokenizer_file())
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


REPORTS = (
    personal_data_report,
    contamination_report,
    quality_scores,
    page_quality,
    repeated_passages,
    near_duplicate_groups,
    packed_sequences,
    predicted_languages,
    deduplicated_lines,
    shard_assignments,
    spelling_variants,
    periodic_runs,
    token_counts,
)
