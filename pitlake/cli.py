"""Command-line interface: ``python -m pitlake <command>``. Jobs exit with status 1 if a data quality check fails."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitlake.lakehouse import Lakehouse
from pitlake.models.adapters import ChatJudge, OnnxEmbedder
from pitlake.models.endpoints import Endpoint, EndpointChat, EndpointEmbedder
from pitlake.models.interfaces import ChatModel, EmbeddingModel
from pitlake.models.stand_ins import QuotingChat, TermCountEmbedder, TermOverlapJudge
from pitlake.operators.monitoring import summarize_quality_gate
from pitlake.operators.rules import QualityError
from pitlake.plans.catalog import discover_queries
from pitlake.plans.customers.history import BookmarkedHistory
from pitlake.plans.customers.sales import snapshot_tables
from pitlake.plans.knowledge import answers
from pitlake.plans.knowledge.conversations import reply_to_conversations
from pitlake.plans.knowledge.evaluation import evaluate
from pitlake.plans.knowledge.refresh import open_retriever, refresh_knowledge_base
from pitlake.plans.knowledge.retrieval import rejected_questions
from pitlake.plans.maintenance.layout import TARGET_FILE_BYTES, cluster, compact_tables
from pitlake.plans.maintenance.profiling import validate_table_health
from pitlake.plans.maintenance.volumes import validate_volume_change
from pitlake.plans.racing import pushed, reports
from pitlake.plans.racing.governance import publish_secured_views
from pitlake.plans.racing.quality import enforce_quality_gate, run_quality_gate
from pitlake.plans.racing.refresh import GATE_REPORT, VOLUME_LOG, refresh_lakehouse
from pitlake.plans.racing.schemas import PUSHED_SCHEMA
from pitlake.session import build_session
from pitlake.sources.external import Connection, JdbcDatabase
from pitlake.sources.files import read_file_stream
from pitlake.sources.messages import KafkaTopics, MessageFolder
from pitlake.sources.tables import StoredTable

log = logging.getLogger("pitlake")

# Read secrets from environment variables to keep them out of process listings.
API_KEY_VARIABLE = "PITLAKE_API_KEY"
PASSWORD_VARIABLE = "PITLAKE_JDBC_PASSWORD"

type Job = Callable[[SparkSession, argparse.Namespace], None]


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a folder of Parquet tables."""
    query = discover_queries()[args.query]
    cli_options = {"output": args.lake, "now": _resolve_now(args)}
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in inspect.signature(query).parameters
    }
    _output_result(query(spark, args.data, **options), args)


def _refresh_lakehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files and result messages, rebuild silver and gold, and run the quality gate."""
    messages = (
        KafkaTopics(args.kafka, ["results"])
        if args.kafka
        else MessageFolder(args.messages)
    )
    lake = Lakehouse(spark, args.lake)
    options = {
        "enforce_constraints": args.enforce,
        "publish": args.publish,
        "rebuild": args.rebuild,
    }
    report = refresh_lakehouse(
        args.landing, messages, lake, _resolve_now(args), **options
    ).report
    summarize_quality_gate(report).show()
    enforce_quality_gate(report)


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate over a refreshed lakehouse."""
    lake = Lakehouse(spark, args.lake)
    report = run_quality_gate(lake.read, lake.table(GATE_REPORT), _resolve_now(args))
    summarize_quality_gate(report).show()
    enforce_quality_gate(report)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a dashboard dataset from a refreshed lakehouse."""
    _output_result(
        reports.dataset(args.dataset, Lakehouse(spark, args.lake).read), args
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over stored tables, which appear as the views layer_table."""
    lake = Lakehouse(spark, args.lake)
    for layer in args.layers:
        for name in lake.layer(layer):
            lake.view(f"{layer}.{name}")
    if args.roles:
        publish_secured_views(lake.read, spark.read.parquet(args.roles), args.user)
    _output_result(spark.sql(args.statement), args)


def _check_row_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare each table's last two logged row counts, and fail if one fell by more than a fifth."""
    _output_result(
        validate_volume_change(Lakehouse(spark, args.lake).table(VOLUME_LOG)), args
    )


def _merge_pushed_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly pushed results into one row per result, and update the live team totals."""
    lake = Lakehouse(spark, args.lake)
    stream = read_file_stream(spark, args.pushed, "parquet", PUSHED_SCHEMA)
    log.info(
        "Results per action, by batch: %s",
        pushed.update_results(stream, lake, _resolve_now(args)),
    )
    _output_result(pushed.update_team_totals(stream, lake), args)


def _load_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the customer history up to the newest version of a change feed."""
    feed = spark.read.parquet(args.feed)
    history = BookmarkedHistory(Lakehouse(spark, args.lake))
    history.bootstrap(feed)
    history.load(feed)
    log.info("The history is at version %d", history.bookmark())


def _snapshot_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace local snapshots by full copies of tables of a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    connection = Connection(
        args.url,
        args.schema,
        {name: value for name, value in credentials.items() if value},
    )
    partition_columns = {
        name: column or None
        for name, _, column in (table.partition(":") for table in args.tables)
    }
    snapshot_tables(
        JdbcDatabase(spark, connection),
        Lakehouse(spark, args.lake),
        partition_columns,
        _resolve_now(args),
    )


def _refresh_knowledge_base(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new article documents, update their chunks and sync both indexes."""
    log.info(
        "%s",
        refresh_knowledge_base(
            args.landing,
            Lakehouse(spark, args.lake),
            _build_embedder(args),
            _resolve_now(args),
        ),
    )


def _answer_questions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of questions, or of conversations, from a refreshed knowledge base."""
    lake = Lakehouse(spark, args.lake)
    input_df = spark.read.parquet(args.questions or args.conversations)
    retriever = open_retriever(lake, _build_embedder(args))
    user = spark.sparkContext.sparkUser()
    assistant_args = (
        retriever,
        _build_chat_model(args),
        lake.table(answers.REQUEST_LOG),
        user,
        _resolve_now(args),
    )
    if args.questions:
        _output_result(
            answers.ask(input_df, *assistant_args).select(
                "question_id", "question", "display_text"
            ),
            args,
        )
    else:
        _output_result(reply_to_conversations(input_df, *assistant_args), args)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the best chunks for a table of questions in the stored indexes of a knowledge base."""
    retriever = open_retriever(Lakehouse(spark, args.lake), _build_embedder(args))
    questions = spark.read.parquet(args.questions)
    if rejected_count := rejected_questions(questions).count():
        log.warning(
            "%d questions name an unknown category and get no hits", rejected_count
        )
    _output_result(retriever.hybrid(answers.requests_with_overrides(questions)), args)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer test questions in every configuration, judge the answers and compare the configurations."""
    lake = Lakehouse(spark, args.lake)
    questions = spark.read.parquet(args.questions)
    chat = _build_chat_model(args)
    retriever = open_retriever(lake, _build_embedder(args))
    user = spark.sparkContext.sparkUser()
    judge = ChatJudge(chat) if args.chat else TermOverlapJudge()
    _output_result(
        evaluate(questions, retriever, chat, judge, lake, user, _resolve_now(args)),
        args,
    )


def _profile_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the tables of a layer, and fail if there are none or one is empty."""
    tables = Lakehouse(spark, args.lake).layer(args.layer)
    _output_result(
        validate_table_health(
            {f"{args.layer}.{name}": table for name, table in tables.items()}
        ),
        args,
    )


def _compact_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite tables that jobs replace, append to or merge into as few large files."""
    for name, outcome in compact_tables(
        Lakehouse(spark, args.lake), args.tables, args.target_bytes
    ).items():
        log.info("%s: %s", name, outcome)


def _cluster_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table so that nearby keys share files."""
    table = Lakehouse(spark, args.lake).table(args.table)
    cluster(table, table, args.columns)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced rows and unfinished writes, for your retention job."""
    for layer in args.layers:
        for table in Lakehouse(spark, args.lake).layer(layer).values():
            for folder in (
                table.unused_folders() if isinstance(table, StoredTable) else ()
            ):
                print(folder)


def _resolve_now(args: argparse.Namespace) -> datetime:
    return args.now or datetime.now(UTC)


def _build_embedder(args: argparse.Namespace) -> EmbeddingModel:
    if args.onnx:
        model_file, tokenizer_file = args.onnx
        return OnnxEmbedder(model_file, model_file, tokenizer_file)
    if args.embeddings:
        url, name = args.embeddings
        return EndpointEmbedder(Endpoint(url, os.environ.get(API_KEY_VARIABLE)), name)
    log.warning(
        "Neither --onnx nor --embeddings given; embedding with the term-count stand-in"
    )
    return TermCountEmbedder()


def _build_chat_model(args: argparse.Namespace) -> ChatModel:
    if args.chat:
        url, name = args.chat
        return EndpointChat(Endpoint(url, os.environ.get(API_KEY_VARIABLE)), name)
    log.warning(
        "No --chat model given; answering with the stand-in that quotes the context"
    )
    return QuotingChat(answers.REFUSAL_WITH_CONTEXT)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_model_options(parser: argparse.ArgumentParser, *, chat: bool) -> None:
    endpoint_kwargs = {
        "nargs": 2,
        "metavar": ("URL", "NAME"),
        "help": f"a served model; its key is in ${API_KEY_VARIABLE}",
    }
    embedder_group = parser.add_mutually_exclusive_group()
    embedder_group.add_argument(
        "--onnx",
        nargs=2,
        metavar=("MODEL", "TOKENIZER"),
        help="a text encoder and its tokenizer",
    )
    embedder_group.add_argument("--embeddings", **endpoint_kwargs)
    if chat:
        parser.add_argument("--chat", **endpoint_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pitlake", description="Lakehouse jobs on Apache Spark and Parquet."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="List the queries that 'run' offers."
    ).set_defaults(job=None)

    def add_command(
        name: str, job: Job, *, needs_lake: bool = True, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake", required=needs_lake, help="the root folder of the stored tables"
        )
        subparser.add_argument(
            "--now",
            type=_parse_timestamp,
            help="the job's clock, in ISO 8601; UTC unless it has an offset",
        )
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            help="the name and value of a Spark setting",
        )
        if has_result:
            subparser.add_argument(
                "--save", help="a new folder for the whole result, as Parquet"
            )
            subparser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="how many rows to show without --save",
            )
        return subparser

    run_parser = add_command("run", _run_query, needs_lake=False, has_result=True)
    run_parser.add_argument("query", choices=discover_queries(), metavar="query")
    run_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )

    refresh_parser = add_command("refresh", _refresh_lakehouse)
    refresh_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with one subfolder of CSV files per entity",
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--messages", help="a folder of captured messages, as Parquet"
    )
    source_group.add_argument(
        "--kafka", help="the bootstrap servers of a broker with the topic 'results'"
    )
    refresh_parser.add_argument(
        "--enforce",
        action="store_true",
        help="refuse a gold table that breaks its constraints",
    )
    refresh_parser.add_argument(
        "--publish", action="store_true", help="register the tables in Spark's catalog"
    )
    refresh_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="also replace the tables that got no new input",
    )

    add_command("gate", _run_quality_gate)
    add_command("volumes", _check_row_counts, has_result=True)
    add_command("report", _run_report, has_result=True).add_argument(
        "dataset", choices=reports.DATASETS
    )
    add_command("load-changes", _load_changes).add_argument(
        "--feed", required=True, help="the change feed, as Parquet"
    )

    sql_parser = add_command("sql", _run_sql, has_result=True)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--layers",
        nargs="+",
        default=["gold"],
        help="the layers whose tables the statement reads",
    )
    sql_parser.add_argument(
        "--roles", help="a Parquet table of roles; adds the views secured_<table>"
    )
    sql_parser.add_argument(
        "--user",
        help="whose rights the secured views apply, by default the session user's",
    )

    snapshot_parser = add_command("snapshot", _snapshot_tables)
    snapshot_parser.add_argument(
        "tables",
        nargs="+",
        metavar="table[:column]",
        help="an integer column splits the reading",
    )
    snapshot_parser.add_argument("--url", required=True, help="the JDBC address")
    snapshot_parser.add_argument("--schema", required=True)
    snapshot_parser.add_argument(
        "--user", help=f"the database user; the password is in ${PASSWORD_VARIABLE}"
    )

    merge_parser = add_command("merge-pushed", _merge_pushed_results, has_result=True)
    merge_parser.add_argument(
        "--pushed",
        required=True,
        help="the folder where pushed results arrive, as Parquet",
    )

    knowledge_parser = add_command("refresh-knowledge", _refresh_knowledge_base)
    knowledge_parser.add_argument(
        "--landing", required=True, help="the folder of JSON documents"
    )
    _add_model_options(knowledge_parser, chat=False)

    ask_parser = add_command("ask", _answer_questions, has_result=True)
    input_group = ask_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--questions", help="a Parquet table of question_id, question and category"
    )
    input_group.add_argument("--conversations", help="a Parquet table of chat messages")
    _add_model_options(ask_parser, chat=True)

    search_parser = add_command("search", _search, has_result=True)
    search_parser.add_argument(
        "--questions",
        required=True,
        help="as for 'ask', optionally with chunk_size and top_k",
    )
    _add_model_options(search_parser, chat=False)

    evaluate_parser = add_command("evaluate", _evaluate, has_result=True)
    evaluate_parser.add_argument(
        "--questions",
        required=True,
        help="a Parquet table of questions and expected answers",
    )
    _add_model_options(evaluate_parser, chat=True)

    add_command("profile", _profile_tables, has_result=True).add_argument("layer")
    add_command("unused", _list_unused_folders).add_argument("layers", nargs="+")

    compact_parser = add_command("compact", _compact_tables)
    compact_parser.add_argument("tables", nargs="+", metavar="layer.table")
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    cluster_parser = add_command("cluster", _cluster_table)
    cluster_parser.add_argument("table", metavar="layer.table")
    cluster_parser.add_argument("columns", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries().items()
        }
        print("\n".join(f"{name:31} {summary}" for name, summary in summaries.items()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(build_session(settings=dict(args.conf)), args)
    except QualityError as exc:
        log.error("%s", exc)
        return 1
    return 0
