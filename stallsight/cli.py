"""Command-line interface: ``python -m stallsight JOB DATA_DIR [options]``. Options map to the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stallsight.operators.embedding import OnnxModel
from stallsight.plans import (
    catalogue,
    datasets,
    imports,
    metrics,
    pictures,
    ranking,
    recommendations,
    search,
    text,
    training,
)
from stallsight.sources.sinks import write_table
from stallsight.streaming import interactions as interaction_streams
from stallsight.streaming import pictures as picture_streams
from stallsight.streaming import searches as search_streams
from stallsight.streaming import sessions as session_streams
from stallsight.streaming import training as training_streams
from stallsight.streaming.runner import Pace

# Lets Spark clean up checkpoints once they are no longer referenced, which long-running streams require.
_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

_JOB_MODULES = (
    catalogue,
    imports,
    datasets,
    pictures,
    training,
    metrics,
    search,
    text,
    ranking,
    recommendations,
    picture_streams,
    search_streams,
    interaction_streams,
    session_streams,
    training_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _json_value(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{value!r} is no number, true, false or JSON list"
        ) from None


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallsight", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--result",
            help="store the result as a table here instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "pace":
                command.add_argument(
                    "--files-per-batch", type=int, default=Pace.files_per_batch
                )
                command.add_argument(
                    "--interval",
                    help="keep running and poll this often, such as '30 seconds'",
                )
            elif parameter.name == "model":
                command.add_argument(
                    "--onnx-model",
                    help="an image network to use instead of the saved model",
                )
            else:
                arg_type = (
                    str if parameter.annotation in (str, str | None) else _json_value
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the job named in ``argv`` on the active session, or on a new session configured with ``settings``."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    builder = SparkSession.builder.appName(f"stallsight {job.__name__}").config(
        map=dict(settings or {})
    )
    spark = (
        SparkSession.getActiveSession()
        or builder.config(_CLEAN_CHECKPOINTS, "true").getOrCreate()
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if onnx_model := options.pop("onnx_model", None):
        options["model"] = OnnxModel(spark, onnx_model)
    result = job(spark, **options)
    if result_path:
        write_table(result, result_path)
    else:
        result.show(truncate=40)
