"""Film catalog, retrieval and question answering as Spark jobs."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from matinee.jobs import batch_jobs
from matinee.operators.vector_index import VectorIndex
from matinee.plans.answering.assistant import Assistant
from matinee.plans.catalog.films import FILM_TABLE, movies_info
from matinee.plans.catalog.refresh import CatalogFiles, CatalogTables, refresh_catalog
from matinee.plans.catalog.tags import RELEVANCE_THRESHOLD
from matinee.plans.retrieval.approximate import SEARCH_INDEX, build_search_index
from matinee.plans.retrieval.documents import get_most_complete_documents
from matinee.plans.retrieval.index import (
    DEFAULT_EMBEDDER,
    DOCUMENT_INDEX,
    DocumentIndex,
    EmbedderMismatchError,
    refresh_index,
)
from matinee.plans.retrieval.vectors import to_index_queries
from matinee.session import open_session
from matinee.sources.dataset import TABLE_CONF_PREFIX, Dataset
from matinee.sources.files import MissingColumnsError, UnreadableSourceError
from matinee.sources.warehouse import (
    ForeignTableError,
    SchemaChangeError,
    UnknownTableError,
    Warehouse,
)
from matinee.streaming import answers, catalog, serving, sessions

# Errors that point at the input or the options, and need no traceback.
INPUT_ERRORS = (
    AnalysisException,
    EmbedderMismatchError,
    ForeignTableError,
    MissingColumnsError,
    SchemaChangeError,
    UnknownTableError,
    UnreadableSourceError,
)
OPTION_HELP = {
    "warehouse": "folder that holds the stored tables",
    "data": "folder that holds each source table as <name>.parquet",
    "inbox": "folder in which new files arrive",
    "vote-inbox": "folder in which new feedback files arrive",
    "movies": "CSV with movieId, title and genres",
    "links": "CSV with movieId and imdbId",
    "scores": "CSV with movieId, tagId and relevance",
    "tags": "CSV with tagId and tag",
    "pages": "crawled pages, in --page-format",
    "model-name": "the name under which the model is registered",
    "versions": "Parquet with name, version and last_updated_timestamp of the registered models",
    "model": "the chat model to use instead of the offline one",
    "embedder": "the embedder to use instead of the offline one",
}


def list_jobs(args: Namespace) -> None:
    """List the batch jobs."""
    for name, job in batch_jobs().items():
        print(f"{name:25} {inspect.getdoc(job).splitlines()[0]}")


def run(args: Namespace) -> DataFrame:
    """Run a batch job on a dataset folder."""
    job = batch_jobs()[args.job]
    options = dict(args.set)
    accepted = inspect.signature(job).parameters
    if args.model:
        options |= (
            {"assistant": _create_assistant(args)}
            if "assistant" in accepted
            else {"model": args.model}
        )
    if args.embedder:
        options["embedder"] = args.embedder
    if unknown := sorted(set(options) - set(accepted)):
        raise SystemExit(f"{args.job} takes no option {', '.join(unknown)}")
    warehouse = _create_warehouse(args)
    if "warehouse" in accepted:
        options["warehouse"] = warehouse
    for source, table in args.read:
        # Reading a table declares it in this session's catalog.
        warehouse.read(table)
        warehouse.spark.conf.set(TABLE_CONF_PREFIX + source, table)
    try:
        rows = job(warehouse.spark, args.data, **options)
    finally:
        for source, _ in args.read:
            warehouse.spark.conf.unset(TABLE_CONF_PREFIX + source)
    return warehouse.overwrite(args.save_as, rows) if args.save_as else rows


def ask(args: Namespace) -> None:
    """Answer typed questions from the document index, after bringing it in line with the stored film table."""
    warehouse = _create_warehouse(args)
    embedder = args.embedder or DEFAULT_EMBEDDER
    data = Dataset(warehouse.spark, args.data) if args.data else None
    documents = DocumentIndex.current(warehouse, embedder, args.index, data)
    questions = warehouse.spark.createDataFrame(
        list(enumerate(args.question)), "query_id bigint, query string"
    )
    for row in sorted(
        _create_assistant(args).answer_texts(questions, documents, embedder).collect()
    ):
        print(f"> {row.query}\n{row.answer}\n")


def refresh(args: Namespace) -> DataFrame:
    """Build the catalog tables from source files, skipping those that are up to date."""
    tables = CatalogTables(args.profile_table, args.catalog_table, args.film_table)
    files = CatalogFiles(
        args.movies,
        args.links,
        args.pages,
        args.scores,
        args.tags,
        args.page_format,
        args.multi_line,
    )
    return refresh_catalog(_create_warehouse(args), files, args.threshold, tables)


def index(args: Namespace) -> DataFrame:
    """Bring the document index in line with a film table, embedding only the documents that changed."""
    actions = refresh_index(
        _create_warehouse(args),
        args.embedder or DEFAULT_EMBEDDER,
        args.film_table,
        args.index,
    )
    return actions.groupBy("action").count()


def serve(args: Namespace) -> DataFrame:
    """Answer the question texts that have arrived as the latest model version, and log the exchanges."""
    warehouse = _create_warehouse(args)
    embedder = args.embedder or DEFAULT_EMBEDDER
    versions = warehouse.spark.read.parquet(args.versions)
    options = {
        "embedder": embedder,
        "assistant": _create_assistant(args),
        "index_name": args.index,
    }
    return answers.serve_new_questions(
        warehouse, args.inbox, args.model_name, versions, **options
    )


def follow_questions(args: Namespace) -> DataFrame:
    """Answer and log the questions that have arrived with vectors. The search index is built once and reopened."""
    warehouse = _create_warehouse(args)
    assistant = _create_assistant(args)
    data = Dataset(warehouse.spark, args.data)
    if not warehouse.exists(SEARCH_INDEX):
        examples = to_index_queries(
            data.read_or_empty("questions").dropDuplicates(["query_id"])
        )
        built = build_search_index(data.read("movie_vectors"))
        built.tuned(examples, assistant.n_films, assistant.recall).save(
            warehouse, SEARCH_INDEX
        )
    if not warehouse.exists(FILM_TABLE):
        movies_info(warehouse.spark, args.data, warehouse)
    vectors = VectorIndex.load(warehouse, SEARCH_INDEX)
    documents = get_most_complete_documents(warehouse.read(FILM_TABLE))
    return answers.answer_new_questions(
        warehouse, args.inbox, vectors, documents, assistant
    )


def follow_sessions(args: Namespace) -> DataFrame:
    """Add the questions that have arrived to their users' sessions."""
    return sessions.update_sessions(_create_warehouse(args), args.inbox)


def follow_scores(args: Namespace) -> DataFrame:
    """Add the score files that have arrived to the tag profiles."""
    warehouse = _create_warehouse(args)
    return catalog.update_tag_profiles(
        warehouse, args.inbox, Dataset(warehouse.spark, args.data).read("genome_tags")
    )


def follow_pages(args: Namespace) -> DataFrame:
    """Apply the crawled pages that have arrived to the film table that refresh has built."""
    return catalog.update_film_table(_create_warehouse(args), args.inbox)


def follow_log(args: Namespace) -> DataFrame:
    """Unpack the exchanges that have arrived into questions and answers."""
    return serving.unpack_new_exchanges(_create_warehouse(args), args.inbox)[0]


def follow_traffic(args: Namespace) -> DataFrame:
    """Add the exchanges that have arrived to the hourly figures."""
    return serving.update_traffic(_create_warehouse(args), args.inbox)


def follow_votes(args: Namespace) -> DataFrame:
    """Join the votes and exchanges that have arrived."""
    return serving.join_new_votes(_create_warehouse(args), args.inbox, args.vote_inbox)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matinee", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, *required: str, plug_ins: Sequence[str] = ()
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in required:
            command.add_argument(f"--{option}", required=True, help=OPTION_HELP[option])
        if "warehouse" in required:
            command.add_argument(
                "--table-format",
                default=Warehouse.file_format,
                help="file format of new tables",
            )
            command.add_argument(
                "--buckets",
                type=int,
                default=Warehouse.n_buckets,
                help="partitions of keyed tables",
            )
        for option in plug_ins:
            command.add_argument(
                f"--{option}",
                type=_imported,
                metavar="MODULE:NAME",
                help=OPTION_HELP[option],
            )
        return command

    add(list_jobs)
    command = add(run, "warehouse", "data", plug_ins=["model", "embedder"])
    command.add_argument(
        "job", choices=batch_jobs(), metavar="job", help="a name from list-jobs"
    )
    command.add_argument(
        "--save-as", metavar="TABLE", help="store the result under this name"
    )
    command.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    command.add_argument(
        "--read",
        type=_option,
        action="append",
        default=[],
        metavar="SOURCE=TABLE",
        help="read a stored table instead",
    )
    asking = add(ask, "warehouse", plug_ins=["model", "embedder"])
    asking.add_argument("question", nargs="+")
    asking.add_argument(
        "--data", help="raw tables to index if the warehouse has no film table"
    )
    indexing = add(index, "warehouse", plug_ins=["embedder"])
    indexing.add_argument("--film-table", default=CatalogTables.movies_info)
    served = add(
        serve,
        "warehouse",
        "inbox",
        "model-name",
        "versions",
        plug_ins=["model", "embedder"],
    )
    for command in (asking, indexing, served):
        command.add_argument(
            "--index", default=DOCUMENT_INDEX, help="name of the document index"
        )
    command = add(refresh, "warehouse", "movies", "links", "scores", "tags", "pages")
    command.add_argument(
        "--page-format", choices=["parquet", "jsonl", "json"], default="parquet"
    )
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted CSV cells",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=RELEVANCE_THRESHOLD,
        help="keep tag scores above this",
    )
    command.add_argument("--profile-table", default=CatalogTables.tag_profiles)
    command.add_argument("--catalog-table", default=CatalogTables.movie_catalog)
    command.add_argument("--film-table", default=CatalogTables.movies_info)
    add(follow_questions, "warehouse", "inbox", "data", plug_ins=["model"])
    add(follow_scores, "warehouse", "inbox", "data")
    for action in (follow_pages, follow_sessions, follow_log, follow_traffic):
        add(action, "warehouse", "inbox")
    add(follow_votes, "warehouse", "inbox", "vote-inbox")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    try:
        rows = args.action(args)
    except INPUT_ERRORS as error:
        raise SystemExit(f"matinee: {error}") from error
    if rows is not None:
        rows.show()


def _create_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(open_session(), args.warehouse, args.table_format, args.buckets)


def _create_assistant(args: Namespace) -> Assistant:
    return Assistant(args.model) if args.model else Assistant()


def _imported(name: str) -> Any:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error


def _option(setting: str) -> tuple[str, Any]:
    """`k=10` gives a number, and `until=2025-03-20` a text."""
    name, _, value = setting.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
