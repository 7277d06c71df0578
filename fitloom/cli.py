"""Command-line interface with one subcommand per job and an option for each job argument and setting."""

import argparse
import dataclasses
import importlib
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.datasets.claims import FEATURE_TYPES
from fitloom.jobs import (
    accounts,
    bundles,
    claims,
    digits,
    fine_tuning,
    ingest,
    numeric,
    prepare,
    sparse,
)
from fitloom.session import create_spark_session
from fitloom.sources.replay import read_parquet_stream
from fitloom.sources.tables import SCHEMAS, write_table
from fitloom.streaming import deliveries, monitoring, scoring, training


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a predefined query, such as ``profiles.column_median``, and write the ``result`` table."""
    module_name, _, query_name = name.rpartition(".")
    result_df = getattr(
        importlib.import_module(f"fitloom.plans.{module_name}"), query_name
    )(spark, data_dir)
    return write_table(result_df, f"{output_dir}/result")


JOBS = (
    ingest.ingest_claims,
    ingest.ingest_digits,
    ingest.ingest_amounts,
    ingest.ingest_sparse,
    ingest.describe_files,
    ingest.merge_claim_deliveries,
    ingest.export_field_file,
    ingest.merge_cost_log,
    prepare.widen_with_indicators,
    prepare.widen_and_scale,
    prepare.apply_recipe,
    prepare.encode_own_levels,
    prepare.split_table,
    prepare.resample_table,
    claims.train_claim_network,
    claims.continue_claim_network,
    claims.submit_claims,
    claims.score_claim_saves,
    claims.boost_claims,
    claims.compare_claim_recipes,
    claims.search_claim_settings,
    bundles.train_claim_bundle,
    bundles.submit_claim_bundle,
    digits.train_digit_softmax,
    digits.train_digit_network,
    digits.submit_digits,
    digits.descend_digit_softmax,
    digits.compare_digit_models,
    digits.validate_edge_classifier,
    accounts.train_value_network,
    accounts.continue_value_network,
    accounts.submit_values,
    accounts.compare_value_models,
    numeric.train_numeric_network,
    numeric.apply_numeric_network,
    sparse.train_boosted_trees,
    sparse.train_factorization,
    sparse.cross_validate_factorization,
    fine_tuning.publish_models,
    run_query,
)

_POLICIES = ", ".join(
    ["id bigint", *(f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items())]
)
# Maps each streaming job to the default schema of the Parquet files in its input directory.
STREAM_SCHEMAS = {
    scoring.score_arriving_policies: _POLICIES,
    scoring.classify_arriving_lines: SCHEMAS["csv_lines"],
    deliveries.track_policies: SCHEMAS["csv_lines"],
    monitoring.track_column_statistics: _POLICIES,
    monitoring.track_vocabulary: _POLICIES,
    monitoring.track_hourly_cost: SCHEMAS["cost_log"],
    monitoring.track_run_status: SCHEMAS["cost_log"],
    training.train_on_arrivals: SCHEMAS["digit_train"],
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, skipping the first (the SparkSession or input stream)."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    options = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": "%(default)s"}
    )
    if annotation is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif typing.get_origin(annotation) is tuple:
        options |= {"type": typing.get_args(annotation)[0], "nargs": "*"}
    else:
        options["type"] = (
            typing.get_args(annotation)[0]
            if isinstance(annotation, types.UnionType)
            else annotation
        )
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. Each option's help text shows its default."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Feature, training and scoring jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*JOBS, *STREAM_SCHEMAS):
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        if job in STREAM_SCHEMAS:
            _add_option(subparser, "input_dir", str, inspect.Parameter.empty)
            _add_option(subparser, "files_per_batch", int, 1000)
            _add_option(subparser, "schema", str, STREAM_SCHEMAS[job])
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field, annotation in typing.get_type_hints(
                    parameter.annotation
                ).items():
                    _add_option(
                        subparser, field, annotation, getattr(parameter.default, field)
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parsed_args = vars(build_parser().parse_args(argv))
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parsed_args.items()
    }
    job = options["job"]

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.default):
            return parameter.annotation(
                **{field: options[field] for field in vars(parameter.default)}
            )
        return options[parameter.name]

    job_args = [resolve_argument(parameter) for parameter in _get_job_parameters(job)]
    spark = create_spark_session(options["master"])
    if job in STREAM_SCHEMAS:
        job(
            read_parquet_stream(
                spark,
                options["input_dir"],
                options["schema"],
                options["files_per_batch"],
            ),
            *job_args,
        )
    else:
        job(spark, *job_args)
