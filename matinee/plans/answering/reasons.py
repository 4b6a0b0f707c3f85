"""Generate a natural-language explanation for each recommended film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull, to_json, when

from matinee.functions.catalog import OMIT_NULLS
from matinee.functions.prompts import QUESTION_FRAME, fill_template
from matinee.functions.text import empty_to_null, is_blank
from matinee.models.chat import ChatModel, ask_model
from matinee.models.offline import explain_from_record
from matinee.operators.joins import lookup_join
from matinee.plans.retrieval.documents import build_film_documents
from matinee.plans.retrieval.vectors import (
    FILMS_PER_QUESTION,
    TARGET_RECALL,
    find_nearest_films,
)
from matinee.plans.rules.screening import score_sentiment
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

REASON_TABLE = "gold.written_reasons"
PUBLIC_RECORD_SCHEMA = (
    "title string, genres array<string>, storyline string, awards string, imdb_rating double, "
    "review_rating double, top_cast array<string>, credit array<string>, url string"
)
REASON_TEMPLATE = f"""Say in one or two sentences why the film below suits the question.
Use nothing but its record, stay fair and measured, and match your tone to the asker's sentiment.
Sentiment: {{sentiment}}
{QUESTION_FRAME}"""


def generate_reasons(
    questions: DataFrame,
    hits: DataFrame,
    documents: DataFrame,
    model: ChatModel,
    template: str = REASON_TEMPLATE,
) -> DataFrame:
    """Generate one `reason` per hit. `questions` must have a `sentiment` column.

    Each prompt contains only the public fields of a single film, so the model cannot confuse films or
    leak ids or tags. The reason is null if the status is `error` or `no_record` (the film has no document).
    """
    records = documents.select(
        "movie_id", from_json("movies_json", PUBLIC_RECORD_SCHEMA).alias("record")
    )
    prompt = fill_template(
        template,
        sentiment="sentiment",
        context=to_json("record", OMIT_NULLS),
        question="query",
    )
    question_hits = hits.join(
        questions.select("query_id", "query", "sentiment"), "query_id"
    )
    model_inputs = lookup_join(question_hits, records, "movie_id", "left")
    return ask_model(model_inputs, when(isnotnull("record"), prompt), model).select(
        "query_id",
        "rank",
        "record.title",
        "record.url",
        "sentiment",
        when(isnull("reply"), "no_record")
        .when(col("failed"), "error")
        .otherwise("ok")
        .alias("status"),
        when(~col("failed"), col("reply")).alias("reason"),
    )


def written_reasons(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: ChatModel = explain_from_record,
) -> DataFrame:
    """Use a chat model to explain each recommendation from the film's record, matching the question's sentiment."""
    dataset = Dataset(spark, data_dir)
    questions = dataset.questions().filter(~is_blank("query"))
    sentiments = score_sentiment(questions, dataset.read_or_empty("lexicon")).select(
        "query_id", "sentiment"
    )
    # Exclude vectors with no matching film in the catalog, since there is no record to base an explanation on.
    film_ids = (
        dataset.read("movies")
        .select(empty_to_null("movieid").alias("movie_id"))
        .distinct()
    )
    vectors = materialize(
        dataset.read("movie_vectors").join(film_ids, "movie_id", "left_semi")
    )
    hits = find_nearest_films(questions, vectors, FILMS_PER_QUESTION, TARGET_RECALL)
    reasons = generate_reasons(
        questions.join(sentiments, "query_id"),
        hits,
        build_film_documents(dataset.catalog_sources()),
        model,
    )
    return (warehouse or Warehouse.fresh(spark)).overwrite(REASON_TABLE, reasons)
