"""Command-line interface for running jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paystrata.jobs import discover_jobs
from paystrata.plans.control.flow_runs import FlowRun
from paystrata.plans.control.parameters import get_job_parameters
from paystrata.plans.topic.publishing import send_random_transactions
from paystrata.sources.tables import read_table
from paystrata.storage.lake import open_lake
from paystrata.streaming.service import request_stop

SHARED_PARAMETERS = ("spark", "data_dir", "lake")


def stop(spark: SparkSession, lake: str) -> None:
    """Signal a lake's long-running jobs to finish in-flight work and shut down."""
    request_stop(spark, open_lake(spark, lake))


def _argparse_kwargs(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    return {
        "type": (
            datetime.fromisoformat if isinstance(default, datetime) else type(default)
        )
    }


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--data",
        dest="data_dir",
        required="data_dir" in parameters,
        help="folder of input tables",
    )
    parser.add_argument(
        "--lake",
        required=job is stop,
        help="folder of tables and checkpoints; reuse it to resume",
    )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet, instead of a preview"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--announce",
        type=int,
        metavar="JOB_ID",
        help="log the run and notify this job's contact",
    )
    parser.add_argument(
        "--announce-env", default="prod", metavar="ENV", help="whose log takes the run"
    )
    for name, parameter in parameters.items():
        if name not in SHARED_PARAMETERS:
            default = parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **_argparse_kwargs(default),
            )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="paystrata", description="Run one job of the payments warehouse."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*discover_jobs().values(), send_random_transactions, stop):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    arguments = parser.parse_args(argv)
    if arguments.announce is not None and not (arguments.data_dir and arguments.lake):
        parser.error(
            "--announce needs --data for the job's parameters and --lake for the log"
        )
    if not all("=" in pair for pair in arguments.conf):
        parser.error("--conf takes KEY=VALUE")
    return arguments


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _, *param_names = inspect.signature(arguments.job).parameters
    result = arguments.job(
        spark, **{name: getattr(arguments, name) for name in param_names}
    )
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _run_announced(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameters = get_job_parameters(
        read_table(spark, arguments.data_dir, "job_parameters"), arguments.announce
    )
    job_df = spark.range(1).select(lit(parameters.job_id).alias("job_id"))
    job_df = job_df.withColumn("recipient", lit(parameters.email_id).cast("string"))
    flow_run = FlowRun(
        open_lake(spark, arguments.lake), arguments.announce_env, arguments.job.__name__
    )
    with flow_run.running(job_df):
        _run(spark, arguments)
    flow_run.announce(job_df, "completed")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parse_args(argv)
    spark_conf = dict(pair.split("=", 1) for pair in arguments.conf)
    spark = (
        SparkSession.builder.appName(arguments.job.__name__)
        .config(map=spark_conf)
        .getOrCreate()
    )
    (_run if arguments.announce is None else _run_announced)(spark, arguments)
