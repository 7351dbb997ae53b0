"""Command line for the jobs. Spark settings come from spark-submit or its defaults file."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import load_ratings, predict_ratings, refresh, similar_businesses
from corate.jobs.nightly import NightlyRefresh
from corate.jobs.rating_store import RatingStore
from corate.operators.als import FactorModel, fit_als
from corate.operators.ratings import distinct_pairs, prepare_ratings
from corate.sources.results import write_predictions
from corate.sources.tables import read_files, stream_files, stream_text
from corate.streaming import models, ratings, scoring

Arguments = argparse.Namespace

# Streaming state grows with event volume, so store it on disk unless the session overrides this.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments before starting Spark, then run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("corate").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("corate").getOrCreate(), args)


def _run_similar(spark: SparkSession, args: Arguments) -> None:
    """Write the business pairs that have nearly the same raters to OUTPUT/pairs."""
    similar_businesses.find_similar_businesses(
        spark, args.input, args.output, args.threshold, args.exact
    )


def _run_check_pairs(spark: SparkSession, args: Arguments) -> None:
    """Print precision and recall of one pairs CSV against another."""
    similar_businesses.compare_pair_files(spark, args.found, args.truth).show()


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Write predictions for the validation pairs to OUTPUT/<method>, and print their RMSE."""
    result = predict_ratings.predict_ratings(
        spark, args.train, args.validation, args.method, args.output
    )
    result.report.show()


def _run_validate(spark: SparkSession, args: Arguments) -> None:
    """Print line counts for the 20 ratings files with the most invalid lines."""
    report = load_ratings.validate_rating_files(spark, {"input": args.input}).drop(
        "dataset"
    )
    report.orderBy(report.n_valid + report.n_headers - report.n_lines).show(
        truncate=False
    )


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Load ratings text files into OUTPUT/ratings, and invalid lines into OUTPUT/quarantine."""
    paths = {"train": args.train, "val": args.validation}
    load_ratings.load_rating_files(spark, paths, args.output)


def _run_fit(spark: SparkSession, args: Arguments) -> None:
    """Fit the factor model to stored RATINGS, and save it in the new folder MODEL."""
    fit_als(_read_stored_ratings(spark, args)).save(args.model)


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Write the predictions of a saved MODEL for stored REQUESTS to OUTPUT/predictions."""
    requests = distinct_pairs(read_files(spark, args.requests, "score_requests"))
    predictions = FactorModel.load(spark, args.model).score(requests)
    write_predictions(predictions, f"{args.output}/predictions")


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a feed into STORE, initialized from RATINGS, and refresh its pairs and weights."""
    store = RatingStore(spark, args.store)
    store.create(_read_stored_ratings(spark, args))
    store.merge(read_files(spark, args.feed, "rating_feed"))
    refresh.refresh_similar_pairs(store)
    refresh.refresh_item_weights(store)


def _run_nightly(spark: SparkSession, args: Arguments) -> None:
    """Merge a nightly feed into STORE, refit both models, and publish them if validation passes."""
    nightly = NightlyRefresh(RatingStore(spark, args.store), tolerance=args.tolerance)
    nightly.start(_read_stored_ratings(spark, args))
    feed = read_files(spark, args.feed, "rating_feed")
    nightly.run(
        args.night, feed, read_files(spark, args.validation, "ratings_val")
    ).show()


def _run_revert(spark: SparkSession, args: Arguments) -> None:
    """Permanently revert one day of feed events, or one nightly merge, in the STORE ratings."""
    store = RatingStore(spark, args.store)
    if args.day:
        version = store.revert_day(args.day, args.number)
    else:
        version = store.revert_merge(args.night, args.number)
    print(
        f"version {version} changes {store.changes(version - 1, version).count()} ratings"
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that stores its tables and checkpoint in FOLDER."""

    def read_stream(option: str, table: str) -> DataFrame:
        return stream_files(
            spark, _get_required_option(args, option), table, args.files_per_batch
        )

    match args.job:
        case "load":
            job = ratings.TextLoader(spark, args.folder)
        case "current-ratings":
            job = ratings.CurrentRatings(spark, args.folder)
        case "daily-activity":
            job = ratings.DailyActivity(spark, args.folder)
        case "business-means":
            job = ratings.BusinessMeans(spark, args.folder)
            job.seed(_read_stored_ratings(spark, args))
        case "similar":
            job = models.SimilarBusinesses(spark, args.folder)
            job.seed(
                read_files(
                    spark, _get_required_option(args, "ratings"), "ratings_train"
                )
            )
        case "factors":
            job = models.FactorUpdates(spark, args.folder)
            job.seed(_read_stored_ratings(spark, args))
        case "score":
            job = scoring.RequestScorer(
                spark, args.folder, _read_stored_ratings(spark, args)
            )
        case _:
            job = scoring.PredictionFeedback(
                spark, args.folder, _read_stored_ratings(spark, args)
            )

    if args.job == "load":
        stream = stream_text(
            spark, _get_required_option(args, "text"), args.files_per_batch
        )
    elif args.job == "score":
        stream = read_stream("requests", "score_requests")
    elif args.job == "feedback":
        requests = read_stream("requests", "score_requests")
        stream = job.together(requests, read_stream("feed", "rating_feed"))
    else:
        stream = read_stream("feed", "rating_feed")
    spark.conf.set(STATE_STORE_SETTING, spark.conf.get(STATE_STORE_SETTING, ROCKSDB))
    job.start(stream, args.interval).awaitTermination()


def _read_stored_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    raw_ratings = read_files(
        spark, _get_required_option(args, "ratings"), "ratings_train"
    )
    return prepare_ratings(raw_ratings, order_by="rating_id")


def _get_required_option(args: Arguments, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"this job needs --{option}")
    return getattr(args, option)


def _resolve_method(choice: str) -> str:
    return (
        predict_ratings.CASES.get(int(choice), choice) if choice.isdecimal() else choice
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, metavar=path_arg.upper())
        return subparser

    similar = add_command("similar", _run_similar, "input", "output")
    similar.add_argument(
        "--threshold", type=float, default=0.5, help="lowest Jaccard index"
    )
    similar.add_argument("--exact", action="store_true", help="miss no pair")

    add_command("check-pairs", _run_check_pairs, "found", "truth")

    predict = add_command("predict", _run_predict, "train", "validation")
    predict.add_argument(
        "method",
        type=_resolve_method,
        choices=predict_ratings.PREDICTORS,
        help=f"a method's name, or its case number: {predict_ratings.CASES}",
    )
    predict.add_argument("output", metavar="OUTPUT")

    add_command("validate", _run_validate, "input")
    add_command("load", _run_load, "train", "validation", "output")
    add_command("fit", _run_fit, "ratings", "model")
    add_command("score", _run_score, "model", "requests", "output")
    add_command("merge", _run_merge, "ratings", "feed", "store")

    nightly = add_command(
        "nightly", _run_nightly, "ratings", "feed", "validation", "store"
    )
    nightly.add_argument(
        "--night", type=int, required=True, help="a rising number, as 2025033100"
    )
    nightly.add_argument(
        "--tolerance", type=float, default=0.02, help="allowed rise in RMSE"
    )

    revert = add_command("revert", _run_revert, "store")
    target = revert.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--day", type=date.fromisoformat, help="UTC day of receipt, as 2025-03-16"
    )
    target.add_argument("--night", type=int, help="the number of a night or a merge")
    revert.add_argument(
        "--number", type=int, help="the revert's own number; by default the next"
    )

    stream = add_command("stream", _run_stream)
    jobs = "load current-ratings daily-activity business-means similar factors score feedback"
    stream.add_argument("job", choices=jobs.split())
    stream.add_argument("folder", metavar="FOLDER")
    stream.add_argument("--ratings", help="the stored ratings to start from")
    stream.add_argument("--feed", help="where rating events arrive")
    stream.add_argument("--requests", help="where prediction requests arrive")
    stream.add_argument("--text", help="where ratings text files arrive")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running with this trigger, as in '1 minute'"
    )
    return parser
