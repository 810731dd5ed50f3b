"""Train, score, explain and monitor churn models on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.deliveries import Delivery
from staylens.operators.model import Model
from staylens.operators.training import ForestSettings
from staylens.plans import (
    columns,
    drift,
    evaluation,
    experiments,
    explanations,
    features,
    files,
    quality,
    retention,
    rows,
    satisfaction,
    scoring,
    training,
    upkeep,
)
from staylens.schema import (
    CHURN_SPEC,
    LABEL,
    PLACEHOLDERS,
    FeatureSpec,
    InputError,
    Ratio,
)
from staylens.session import build_session
from staylens.sources.folders import require_disjoint_paths
from staylens.sources.tables import read_table, write_table
from staylens.sources.text_files import read_csv
from staylens.sources.versioned import Versions
from staylens.streaming import monitors, retraining
from staylens.streaming.feed import read_feed
from staylens.streaming.scoring import start_scoring, start_scoring_as_published

JOB_MODULES = (
    files,
    rows,
    columns,
    features,
    quality,
    training,
    experiments,
    scoring,
    upkeep,
    evaluation,
    explanations,
    retention,
    drift,
)

MODEL_STREAMING_JOBS = {
    "scores": start_scoring,
    "daily-risk": monitors.start_daily_risk,
    "customer-risk": monitors.start_customer_risk,
    "confusion": monitors.start_confusion_matrix,
}


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public jobs that need only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and name[0] != "_"
            ):
                signature = inspect.signature(job)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation == "DataFrame"
                ):
                    jobs[name] = job
    return jobs


def _ratio(text: str) -> Ratio:
    match = re.fullmatch("(.+)=(.+)/(.+)", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form NAME=DIVIDEND/DIVISOR"
        )
    return Ratio(*match.groups())


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    if args.inputs:
        spec = FeatureSpec(tuple(args.inputs), ratios=tuple(args.ratios))
    else:
        spec = replace(CHURN_SPEC, ratios=(*CHURN_SPEC.ratios, *args.ratios))
    return replace(spec, placeholders=tuple(args.missing), excluded=tuple(args.exclude))


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    size_params = {
        "n_trees": args.trees,
        "max_depth": args.max_depth,
        "max_rows": args.max_rows,
    }
    return ForestSettings(**size_params, balanced=args.balanced)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on a CSV file, test it on held-out rows, and save it."""
    if args.all_inputs:
        input_df = read_csv(spark, args.input, multiline=args.multiline)
        args.inputs = input_df.drop(args.key, args.label).columns
    run = training.train_from_csv(
        spark,
        args.input,
        args.model,
        multiline=args.multiline,
        key=args.key,
        label=args.label,
        spec=_build_feature_spec(args),
        settings=_build_forest_settings(args),
        n_reasons=args.reasons,
        unique_key=not args.keys_repeat,
    )
    run.confusion.orderBy(*run.confusion.columns).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and explain the rows of a CSV file, and write the results as CSV."""
    scoring.score_csv(
        spark,
        args.input,
        args.model,
        args.output,
        model_name=args.model_name,
        n_reasons=args.reasons,
        keep=args.keep,
        multiline=args.multiline,
        in_order=not args.any_order,
    )


def _score_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each CSV file in a folder using its own header, with one output folder per file."""
    require_disjoint_paths(spark, args.input, args.output)
    model = Model.load(spark, args.model, args.model_name).explaining(args.reasons)
    scoring.score_delivery(Delivery.at(spark, args.input), model, args.output, args.key)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the results for the first five records of a CSV file or data folder as JSON."""
    print(scoring.preview_as_json(spark, args.input, args.model, args.model_name))


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a customer CSV file with a synthetic satisfaction score added."""
    cols = {"key": args.key, "products": args.products, "label": args.label}
    satisfaction.add_satisfaction_to_csv(
        spark, args.input, args.output, args.multiline, **cols
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a model to another location, such as one watched by a scoring stream."""
    Model.load(spark, args.model, args.model_name).save(args.output)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain and publish a model if the "labels" stream stored new labels since the last run."""
    customers = read_table(spark, args.data_dir, "churn_source")
    model = retraining.retrain(
        customers, args.job_dir, args.model, _build_forest_settings(args)
    )
    print(f"published {model.name}" if model else "no new labels")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the old versions of a model or table, which may be deleted once nothing reads them."""
    for version in Versions(spark, args.location).superseded():
        print(version)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job or report on the tables in a data folder."""
    job = get_table_jobs()[args.job]
    cli_options = {"model_name": args.model_name, "output_dir": args.output_dir}
    options = {name: value for name, value in cli_options.items() if value}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise InputError(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    if args.save:
        require_disjoint_paths(spark, args.data_dir, args.save)
    result = job(spark, args.data_dir, **options)
    if args.save:
        write_table(result, args.save)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    stream_df = read_feed(spark, args.landing_dir)
    if args.job == "fills":
        query = monitors.start_fill_values(stream_df, args.job_dir, args.every)
    elif args.job == "labels":
        query = retraining.start_storing_labels(stream_df, args.job_dir, args.every)
    elif not args.model:
        raise InputError(f"{args.job} needs --model")
    elif args.job == "published-scores":
        query = start_scoring_as_published(
            stream_df, args.model, args.job_dir, args.every
        )
    else:
        model = Model.load(spark, args.model, args.model_name)
        query = MODEL_STREAMING_JOBS[args.job](
            stream_df, model, args.job_dir, args.every
        )
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    train = add_command("train", _train, "input", "model")
    train.add_argument(
        "--keys-repeat", action="store_true", help="the key may repeat or be empty"
    )
    train.add_argument(
        "--inputs", nargs="+", help="columns to learn from, if not the churn inputs"
    )
    train.add_argument(
        "--all-inputs", action="store_true", help="learn from every other column"
    )
    train.add_argument(
        "--ratios", nargs="+", type=_ratio, default=[], metavar="NAME=A/B"
    )
    train.add_argument(
        "--exclude", nargs="+", default=[], help="columns never to learn from"
    )
    train.add_argument(
        "--missing", nargs="*", default=PLACEHOLDERS, help="texts for no value"
    )
    retrain = add_command("retrain", _retrain, "data_dir", "job_dir", "model")

    score = add_command("score", _score, "input", "model", "output")
    score.add_argument(
        "--keep", nargs="*", help="input columns to repeat (default: the ids)"
    )
    score.add_argument(
        "--any-order", action="store_true", help="save the sort into input order"
    )
    score_files = add_command("score-files", _score_files, "input", "model", "output")
    score_files.add_argument(
        "--key", help="the id column, if not the one that the model saved"
    )
    preview = add_command("preview", _preview, "input", "model")
    enrich = add_command("enrich", _enrich, "input", "output")
    enrich.add_argument("--products", default="num_of_products")
    publish = add_command("publish", _publish, "model", "output")
    add_command("superseded", _superseded, "location")

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=get_table_jobs(), metavar="JOB", help=", ".join(get_table_jobs())
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir", help="where a job that stores tables or models keeps them"
    )
    run.add_argument(
        "--save", help="write the result here as Parquet and don't print it"
    )

    stream = add_command("stream", _stream)
    streaming_jobs = [*MODEL_STREAMING_JOBS, "published-scores", "labels", "fills"]
    stream.add_argument("job", choices=streaming_jobs)
    stream.add_argument("landing_dir")
    stream.add_argument("job_dir")
    stream.add_argument("--model")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    for fit_cmd in (train, retrain):
        fit_cmd.add_argument("--trees", type=int, default=ForestSettings.n_trees)
        fit_cmd.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
        fit_cmd.add_argument(
            "--max-rows", type=int, help="fit the trees on a sample of this size"
        )
        fit_cmd.add_argument(
            "--balanced", action="store_true", help="weigh both classes the same"
        )
    for csv_cmd in (train, score, enrich):
        csv_cmd.add_argument(
            "--multiline", action="store_true", help="fields may span lines"
        )
    for label_cmd in (train, enrich):
        label_cmd.add_argument("--key", default="customer_id")
        label_cmd.add_argument("--label", default=LABEL)
    for explain_cmd in (train, score, score_files):
        explain_cmd.add_argument(
            "--reasons", type=int, help="how many (default: as saved, or five)"
        )
    for model_cmd in (score, score_files, preview, publish, run, stream):
        model_cmd.add_argument(
            "--model-name", help="which one, if the folder has several models"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except InputError as error:
        print(f"staylens: {error}", file=sys.stderr)
        return 2
    return 0
