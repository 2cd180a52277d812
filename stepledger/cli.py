"""Score analytics for a rhythm-game competition."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.cleaning import clean_scores, filter_within_season
from stepledger.operators.ordering import get_display_order
from stepledger.operators.quality import VALIDATED_METRICS
from stepledger.plans import export_jobs, feed_jobs
from stepledger.plans.merges import BestScores, ExportScores, RunningSummary
from stepledger.plans.player_reports import report_folder, report_players
from stepledger.plans.salvage import salvage_exports
from stepledger.plans.season_analysis import run_season_analysis
from stepledger.queries.index import all_queries
from stepledger.queries.inputs import CompetitionData
from stepledger.rules import AS_OF_DATE, HARDEST_LEVELS
from stepledger.session import build_session, build_local_session
from stepledger.sources.export_files import read_player_exports, stream_export_files
from stepledger.sources.filesystem import Folder
from stepledger.sources.store import LoadId, open_table, store_table
from stepledger.sources.tables import SCHEMAS, build_seasons_table
from stepledger.streaming.activity import LiveLevelActivity, LivePlayerActivity
from stepledger.streaming.feed import stream_feed
from stepledger.streaming.intake import LiveDistinctAttempts, LiveExportTotals
from stepledger.streaming.rankings import (
    LiveChartLeaderboards,
    LiveProgression,
    LiveSongPoints,
)

_JOBS = {
    "ingest": lambda data, output: export_jobs.ingest_exports(
        data.exports, data.seasons, output
    ),
    "audit": lambda data, output: export_jobs.audit_exports(
        data.exports, data.seasons, data.table("stated_figures"), output
    ),
    "season_report": lambda data, output: export_jobs.report_seasons(
        data.exports, data.seasons, output
    ),
    "progression_report": lambda data, output: export_jobs.report_progression(
        data.exports, data.seasons, output
    ),
    "level_report": lambda data, output: export_jobs.report_levels(
        data.exports, data.seasons, output
    ),
    "summary": lambda data, output: export_jobs.build_summary_table(
        data.exports, data.seasons, output
    ),
    "salvage": lambda data, output: salvage_exports(data.exports, output),
    "validate": lambda data, output: feed_jobs.validate_submissions(
        data.table("submissions"), data.charts, output
    ),
    "season_tables": lambda data, output: feed_jobs.store_season_tables(
        data.scores, data.charts, output
    ),
    "dashboard": lambda data, output: feed_jobs.publish_dashboard(
        data.scores, data.charts, output
    ),
}
_LIVE_TABLES = {
    "song_points": LiveSongPoints,
    "progression": LiveProgression,
    "chart_leaderboards": LiveChartLeaderboards,
    "player_activity": LivePlayerActivity,
    "level_activity": LiveLevelActivity,
    "distinct_attempts": LiveDistinctAttempts,
    "export_totals": LiveExportTotals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stepledger").setLevel(logging.INFO)
    spark = build_local_session(options.local) if options.local else build_session()
    _show_result(options.run(spark, options), options)


def _show_result(df: DataFrame, options: argparse.Namespace) -> None:
    df.orderBy(get_display_order(df)).show(options.show, truncate=40)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    result_df = all_queries()[options.name](spark, options.data)
    return (
        store_table(result_df, options.output, options.name)
        if options.output
        else result_df
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a batch job over a folder of tables, overwriting its previous output."""
    return _JOBS[options.name](CompetitionData(spark, options.data), options.output)


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a folder of newly delivered uploads or submissions into a stored table."""
    data = CompetitionData(spark, options.data)
    delivery = CompetitionData(spark, options.delivery)
    path = f"{options.output}/{options.table}"
    if options.table == "export_scores":
        target_table = ExportScores(spark, path)
        target_table.merge(delivery.exports, data.seasons)
        return target_table.read()
    scores_df = filter_within_season(
        clean_scores(delivery.table("submissions")), data.seasons
    )
    if options.table == "best_scores":
        target_table = BestScores(spark, path)
        target_table.start_from(data.best_scores)
        target_table.merge(scores_df)
    else:
        target_table = RunningSummary(spark, path)
        target_table.merge(scores_df, LoadId(Folder(spark, delivery.data_dir).uri()))
    return target_table.read()


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the full analysis of a folder of export files."""
    return run_season_analysis(
        spark, options.exports, options.output, dict(options.end_date)
    )


def _run_comparison(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare two seasons of one player from their downloaded exports."""
    exports_df = read_player_exports(spark, dict([options.base, options.other]))
    seasons_df = build_seasons_table(spark, dict(options.end_date))
    season_labels = options.base[0], options.other[0]
    expected_df = spark.createDataFrame(
        [(0, *metric) for metric in options.stated], SCHEMAS["stated_figures"]
    )
    export_jobs.ingest_exports(exports_df, seasons_df, options.output)
    export_jobs.report_levels(exports_df, seasons_df, options.output, *season_labels)
    export_jobs.build_summary_table(exports_df, seasons_df, options.output)
    comparison_df = export_jobs.report_seasons(
        exports_df, seasons_df, options.output, *season_labels
    )
    report_players(
        exports_df,
        options.output,
        seasons_df,
        expected_df,
        options.as_of,
        dict(options.levels) or HARDEST_LEVELS,
    )
    for name in (
        "ingest_report",
        "stated_figures",
        "top_plays",
        "progression",
        "level_comparison",
        "sections",
    ):
        print(name)
        _show_result(open_table(spark, f"{options.output}/{name}").read(), options)
    return comparison_df


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write every player's ordered report from a folder of export files."""
    data = CompetitionData(spark, options.data)
    levels = dict(options.levels) or HARDEST_LEVELS
    expected_df = data.table("stated_figures")
    return report_folder(
        spark,
        options.exports,
        options.output,
        data.seasons,
        expected_df,
        options.as_of,
        levels,
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream files from a landing folder into a live table."""
    data = CompetitionData(spark, options.data)
    table_cls = _LIVE_TABLES[options.table]
    path = f"{options.output}/{options.table}"
    if table_cls is LiveExportTotals:
        live_table = LiveExportTotals(spark, path, data.seasons)
        stream_df = stream_export_files(spark, options.landing, options.files_per_batch)
    else:
        live_table = table_cls(spark, path)
        stream_df = stream_feed(spark, options.landing, options.files_per_batch)
        if table_cls is not LiveDistinctAttempts:
            stream_df = filter_within_season(clean_scores(stream_df), data.seasons)
        if table_cls is LiveLevelActivity:
            stream_df = with_chart_attributes(stream_df, data.charts, "level")
    if not options.every:
        return live_table.catch_up(stream_df)
    live_table.follow(stream_df, options.every).awaitTermination()
    return live_table.read()


def _parse_season_value(text: str) -> tuple[str, str]:
    season, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected SEASON=VALUE, got {text!r}")
    return season, value


def _parse_end_date(text: str) -> tuple[str, date]:
    season, date_str = _parse_season_value(text)
    return season, date.fromisoformat(date_str)


def _parse_levels(text: str) -> tuple[str, list[int]]:
    season, levels = _parse_season_value(text)
    return season, [int(level) for level in levels.split(",")]


def _parse_expected_metric(text: str) -> tuple[str, str, float]:
    season, metric_spec = _parse_season_value(text)
    metric, _, value = metric_spec.partition(":")
    if metric not in VALIDATED_METRICS:
        raise argparse.ArgumentTypeError(
            f"the metric must be one of {', '.join(VALIDATED_METRICS)}"
        )
    return season, metric, float(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stepledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, *, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=needs_output, help="folder for the stored tables"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return subparser

    query_parser = add_command("query", _run_query, needs_output=False)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=_JOBS)

    merge_parser = add_command("merge", _run_merge)
    merge_parser.add_argument(
        "table", choices=["export_scores", "best_scores", "running_summary"]
    )
    merge_parser.add_argument(
        "delivery",
        help="folder with the new exports.parquet or submissions.parquet; one per delivery",
    )

    analyse_parser = add_command("analyse", _run_analysis)
    analyse_parser.add_argument("exports", help="folder of export files")

    compare_parser = add_command("compare", _run_comparison)
    compare_parser.add_argument(
        "base", type=_parse_season_value, help="SEASON=FILE of the earlier season"
    )
    compare_parser.add_argument(
        "other", type=_parse_season_value, help="SEASON=FILE of the later season"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("exports", help="folder of export files")

    follow_parser = add_command("follow", _run_stream)
    follow_parser.add_argument("table", choices=_LIVE_TABLES)
    follow_parser.add_argument("landing", help="folder to watch")
    follow_parser.add_argument(
        "--every", help='interval such as "1 minute"; without it, catch up and stop'
    )
    follow_parser.add_argument("--files-per-batch", type=int, default=1000)

    for subparser in (
        query_parser,
        job_parser,
        merge_parser,
        report_parser,
        follow_parser,
    ):
        subparser.add_argument(
            "--data", required=True, help="folder of the competition's tables"
        )
    for subparser in (analyse_parser, compare_parser):
        _add_repeatable_argument(
            subparser,
            "--end-date",
            _parse_end_date,
            "SEASON=DATE",
            "last day that counts in a season",
        )
    for subparser in (compare_parser, report_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=AS_OF_DATE,
            metavar="DATE",
            help="day of the top 75",
        )
        _add_repeatable_argument(
            subparser,
            "--levels",
            _parse_levels,
            "SEASON=13,14",
            "levels whose charts are listed",
        )
    _add_repeatable_argument(
        compare_parser,
        "--stated",
        _parse_expected_metric,
        "SEASON=METRIC:VALUE",
        "a known total to check",
    )
    return parser


def _add_repeatable_argument(
    parser: argparse.ArgumentParser, flag: str, parse_fn, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=parse_fn,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )
