"""Predefined corpus jobs. Each applies one operator to all ``documents`` in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.cleaning.decontamination import detect_contamination
from topicmill.llm.cleaning.identifiers import PII_RULES
from topicmill.llm.cleaning.sanitising import sanitise
from topicmill.llm.corpus import Corpus
from topicmill.llm.dedup.exact import find_exact_duplicates
from topicmill.llm.dedup.lines import drop_duplicate_lines
from topicmill.llm.dedup.near import NEAR_DUPLICATE_SIMILARITY, find_near_duplicates
from topicmill.llm.scoring.language_model import train_and_score
from topicmill.llm.scoring.quality import MIN_SCORE, QualityModel
from topicmill.llm.scoring.toxicity import SeverityModel
from topicmill.llm.scoring.training import is_held_out
from topicmill.llm.tokens.counts import prefix_counts, total_tokens
from topicmill.llm.tokens.packing import split_into_pieces, pack

# Tokenizer file names, relative to TOKENIZER_DIR.
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and keep the largest id in each group."""
    return find_exact_duplicates(Corpus(spark, data_dir).documents())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return build_packing_plan(Corpus(spark, data_dir).documents())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with 20% of the labels held out from training."""
    corpus = Corpus(spark, data_dir)
    return (
        train_quality_model(corpus)
        .score(corpus.documents())
        .select(
            "doc_id",
            is_held_out(QUALITY_FOLDS).alias("held_out"),
            "score",
            (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
            F.size("line_scores").alias("n_lines"),
            F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
                "n_bad_lines"
            ),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, either verbatim or with substituted values."""
    corpus = Corpus(spark, data_dir)
    return detect_contamination(corpus.documents(), corpus.benchmark())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise every document and report its detected spans and PII counts."""
    pii_spans = F.filter("spans", lambda span: span["kind"] != "term")
    return sanitise(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *[_count_spans_of_kind(rule.name) for rule in PII_RULES],
        F.sha2(_format_spans(pii_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of similar lines."""
    return drop_duplicate_lines(Corpus(spark, data_dir).documents())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    docs = Corpus(spark, data_dir).documents()
    return train_and_score(docs, ~is_held_out(LANGUAGE_MODEL_FOLDS)).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toxicity severity of every document."""
    corpus = Corpus(spark, data_dir)
    return SeverityModel.fit_flags(corpus.documents(), corpus.labels()).score(
        corpus.documents()
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents with more than 512."""
    return prefix_counts(
        Corpus(spark, data_dir).documents(), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% five-word shingle similarity, keeping each cluster's smallest id."""
    similarity = replace(NEAR_DUPLICATE_SIMILARITY, threshold=0.85, band_rows=7)
    return find_near_duplicates(Corpus(spark, data_dir).documents(), similarity)


JOBS = (
    exact_duplicates,
    near_duplicates,
    deduplicated_lines,
    benchmark_leaks,
    personal_data,
    quality_scores,
    toxicity_scores,
    language_model_scores,
    token_counts,
    packed_sequences,
)


def train_quality_model(corpus: Corpus) -> QualityModel:
    """Train a quality model on the corpus, excluding the held-out labels."""
    return QualityModel.fit(
        corpus.documents(), corpus.labels().filter(~is_held_out(QUALITY_FOLDS))
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a checksum."""
    pieces = split_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _count_spans_of_kind(kind: str) -> Column:
    matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
    return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
