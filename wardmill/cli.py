"""Command-line interface. Each job is a subcommand generated from its function signature and docstring."""

import argparse
import inspect
import sys
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs import articles, claims, epidemic, pairs, prices, sensors, sentiment
from wardmill.queries.catalog import all_queries
from wardmill.session import build_session
from wardmill.sources.storage import MissingSourceError
from wardmill.sources.tables import read_parquet, stream_parquet
from wardmill.streaming import claims as claim_streams
from wardmill.streaming import epidemic as epidemic_streams
from wardmill.streaming import sensors as sensor_streams
from wardmill.streaming import texts as text_streams
from wardmill.streaming import vibration as vibration_streams
from wardmill.streaming.runner import LiveTable

JOBS: dict[str, Callable] = {
    "sensor-stages": sensors.run_stages,
    "sensor-consolidate": sensors.consolidate,
    "sensor-clean": sensors.clean,
    "sensor-features": sensors.features,
    "sensor-outliers": sensors.outlier_report,
    "sensor-fences": sensors.store_fences,
    "sensor-export": sensors.export_sorted,
    "feed-manifest": sensors.feed_manifest,
    "claims-copy": claims.copy_claims,
    "claims-facilities": claims.facility_report,
    "claims-extract": claims.save_act_extract,
    "claims-report": claims.regional_report,
    "epidemic-incidence": epidemic.load_incidence,
    "epidemic-totals": epidemic.save_daily_totals,
    "epidemic-regions": epidemic.save_named_regions,
    "epidemic-merge": epidemic.merge_release,
    "prices-load": prices.load_prices,
    "article-records": articles.save_records,
    "article-conclusions": articles.save_conclusions,
    "article-abstracts": articles.save_abstracts,
    "article-corpus": articles.save_search_corpus,
    "score-conclusions": sentiment.score_conclusions,
    "score-pretrained": sentiment.score_with_pretrained,
    "score-abstracts": sentiment.score_abstracts,
    "abstracts-table": sentiment.save_scored_abstracts,
    "abstracts-row": sentiment.look_up_abstract,
    "abstracts-charts": sentiment.chart_abstracts,
    "conclusions-compare": sentiment.compare_on_conclusions,
    "reviews-compare": sentiment.compare_with_truth,
    "reviews-classify": sentiment.classify_reviews,
    "pairs-submission": pairs.make_submission,
    "stream-sensors": sensor_streams.consolidate,
    "stream-minutes": vibration_streams.minute_stats,
    "stream-alerts": vibration_streams.outlier_alerts,
    "stream-stays": claim_streams.stays_per_facility,
    "stream-procedures": claim_streams.procedure_volume,
    "stream-epidemic": epidemic_streams.daily_totals,
    "stream-conclusions": text_streams.article_conclusions,
    "stream-reviews": text_streams.review_scores,
}

# Maps each DataFrame job parameter to its table. On the command line, these are passed as Parquet paths.
TABLE_PARAMETERS = {
    "readings": "vibration_readings",
    "modes": "milling_modes",
    "stays": "hospital_stays",
    "acts": "hospital_acts",
    "patients": "epidemic_patients",
    "pages": "journal_pages",
    "reviews": "labelled_reviews",
}

_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    DataFrame: {"help": "Parquet file or folder"},
    int: {"type": int},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
    Collection[str]: {"nargs": "*"},
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardmill")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="save the result as a new Parquet folder instead of showing it"
    )

    commands.add_parser("list", help="List the ready-made queries.")
    query_parser = commands.add_parser(
        "query", parents=[common], help="Run a query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")

    for name, job in JOBS.items():
        job_parser = commands.add_parser(
            name,
            parents=[common],
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
        )
        for param in inspect.signature(job).parameters.values():
            arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(param.annotation)
            if arg_options is not None and param.default is param.empty:
                job_parser.add_argument(param.name, **arg_options)
            elif arg_options is not None:
                job_parser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    default=param.default,
                    **arg_options,
                )
    return parser


def _run_job(spark: SparkSession, job: Callable, cli_args: dict) -> DataFrame:
    signature = inspect.signature(job)
    is_stream = signature.return_annotation is LiveTable
    read = stream_parquet if is_stream else read_parquet
    job_kwargs = {
        name: cli_args[name] for name in signature.parameters if name in cli_args
    }
    for name, param in signature.parameters.items():
        if param.annotation is SparkSession:
            job_kwargs[name] = spark
        elif param.annotation is DataFrame:
            job_kwargs[name] = read(spark, cli_args[name], TABLE_PARAMETERS[name])
    return job(**job_kwargs).result() if is_stream else job(**job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:36} {_get_doc_summary(query)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session(f"wardmill {args.command}")
    try:
        if args.command == "query":
            result_df = all_queries()[args.name](spark, args.data_dir)
        else:
            result_df = _run_job(spark, JOBS[args.command], vars(args))
    except (MissingSourceError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0
