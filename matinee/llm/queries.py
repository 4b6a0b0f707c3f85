"""Report queries that run an operator over a full dataset table with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    try_divide,
)

from matinee.llm.bpe import BytePairVocabulary, encode_documents
from matinee.llm.embedding_dedup import find_near_duplicate_vectors
from matinee.llm.language import LanguageIdentifier
from matinee.llm.lattice import PieceVocabulary
from matinee.llm.licences import scan_licences
from matinee.llm.lm_scoring import score_documents
from matinee.llm.mixing import mix_sources
from matinee.llm.pii import SpanClassifier
from matinee.llm.pivot_search import PivotIndex, quantise
from matinee.llm.simhash import find_near_duplicate_groups
from matinee.llm.tables import is_held_out, read_table, get_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
# Notices whose counts and positions are listed separately in the licence report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in five is held out of training so that accuracy can be measured."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5)
    )
    model = LanguageIdentifier.fit(documents.filter(~col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    detections = SpanClassifier.fit(documents).find(documents)
    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, their terms, and the positions of the four most common notices."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over the subword lattice. One in ten is held out of all counts."""
    vocabulary = PieceVocabulary.read(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, is_held_out(10)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by quantised inner product for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vector = quantise(col("embedding"), 1024)
    index = PivotIndex.build(embeddings, "vec_id", vector)
    hits = index.search(
        embeddings.filter(col("vec_id") % 100 == 0), "vec_id", vector, k=10
    )
    return hits.withColumnRenamed("id", "vec_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group and keep flag, and the audited recall."""
    result = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    recall = result.audits.agg(try_divide(F.sum("n_found"), F.sum("n_true"))).first()[0]
    return result.groups.withColumn("audited_recall", lit(recall).cast("double"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source's character share proportional to the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=2.0, epochs=1.0
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = BytePairVocabulary.read(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        packed=True,
        round_trip=True,
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)
