"""Shared query inputs, defined as DataFrames and as SQL CTEs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators.cleaning import (
    clean_best_scores,
    clean_scores,
    filter_within_season,
)
from stepledger.sources.export_files import write_export_files
from stepledger.sources.export_json import parse_exports
from stepledger.sources.filesystem import Folder
from stepledger.sources.tables import read_table
from stepledger.sources.workspace import new_scratch_path, staging_folder


@dataclass
class CompetitionData:
    """Provides raw and cleaned DataFrames for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def seasons(self) -> DataFrame:
        """Each season's end date."""
        return self.table("seasons")

    @cached_property
    def charts(self) -> DataFrame:
        """The organisers' chart catalog."""
        return self.table("chart_catalog")

    @cached_property
    def scores(self) -> DataFrame:
        """The feed's attempts, cleaned and filtered by the season cutoff."""
        return filter_within_season(
            clean_scores(self.table("submissions")), self.seasons
        )

    @cached_property
    def best_scores(self) -> DataFrame:
        """The site's best-score records, cleaned and filtered by the season cutoff."""
        return filter_within_season(
            clean_best_scores(self.table("top_scores")), self.seasons
        )

    @cached_property
    def exports(self) -> DataFrame:
        """The parsed exports."""
        return parse_exports(self.table("exports"))

    def unpack_exports(self) -> str:
        """Write the exports to a new directory and return its path. It is deleted when the application exits."""
        export_dir = new_scratch_path(self.spark, "export-files")
        write_export_files(self.table("exports"), export_dir)
        Folder(self.spark, export_dir).remove_at_exit()
        return export_dir

    @contextmanager
    def export_files(self) -> Iterator[str]:
        """Write the exports to a staging directory and yield its path. It is deleted when the context exits."""
        with staging_folder(self.spark, "export-files") as export_dir:
            write_export_files(self.table("exports"), export_dir)
            yield export_dir


_PLAY_DATE_SQL = """CASE
    WHEN strftime(try_strptime(date_added, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%dT%H:%M:%S.%gZ')
        = date_added AND date_added >= '0001'
    THEN try_cast(date_added[:10] AS DATE) END"""

FEED_INPUTS_SQL = f"""
WITH RECURSIVE
charts AS (SELECT DISTINCT * FROM chart_catalog),
dated_submissions AS (SELECT *, {_PLAY_DATE_SQL} AS score_date FROM submissions),
scores AS (
    SELECT s.* FROM dated_submissions s LEFT JOIN seasons USING (tournament_year)
    WHERE end_date IS NULL OR score_date <= end_date
),
best AS (
    SELECT t.*, {_PLAY_DATE_SQL} AS score_date
    FROM top_scores t LEFT JOIN seasons USING (tournament_year)
    WHERE ex IS NOT NULL AND (end_date IS NULL OR score_date <= end_date)
)"""

EXPORT_INPUTS_SQL = f"""
WITH
documents AS (
    SELECT export_id, player_id, tournament_year, json_extract(doc, '$.charts[*]') AS items
    FROM (
        SELECT *, if(starts_with(body, chr(65279)), body[2:], body) AS unmarked,
            CASE WHEN json_valid(unmarked) THEN unmarked END AS doc
        FROM exports
    )
    WHERE json_type(doc, '$.charts') = 'ARRAY'
),
raw_entries AS (
    SELECT export_id, player_id, tournament_year, unnest(items) AS entry,
        (generate_subscripts(items, 1) - 1)::INT AS entry_index
    FROM documents
),
raw_plays AS (
    SELECT *, false AS is_best, unnest(json_extract(entry, '$.scores[*]')) AS play FROM raw_entries
    UNION ALL
    SELECT *, true, json_extract(entry, '$.topScore') FROM raw_entries
),
declared AS (
    SELECT holder, unnest(paths) AS path, types FROM (VALUES
        ('entry', ['$', '$.topScore'], ['OBJECT']),
        ('entry', ['$.id', '$.points', '$.playstyle', '$.meter'], ['BIGINT', 'UBIGINT']),
        ('entry', ['$.title', '$.subtitle', '$.artist', '$.pack', '$.stepartist',
            '$.techDescription', '$.difficulty'], ['VARCHAR']),
        ('entry', ['$.minBpm', '$.maxBpm'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
        ('entry', ['$.isNoCmod'], ['BOOLEAN']),
        ('entry', ['$.scores'], ['ARRAY']),
        ('play', ['$'], ['OBJECT']),
        ('play', ['$.dateAdded'], ['VARCHAR']),
        ('play', ['$.clearType', '$.fantasticPlus', '$.ex', '$.points'], ['BIGINT', 'UBIGINT'])
    ) AS fields(holder, paths, types)
),
mistyped AS (
    SELECT export_id
    FROM (
        SELECT export_id, 'entry' AS holder, entry AS item FROM raw_entries
        UNION ALL SELECT export_id, 'play', play FROM raw_plays
    ) JOIN declared USING (holder)
    WHERE json_type(item, path) <> 'NULL' AND NOT list_contains(types, json_type(item, path))
),
readable AS (
    SELECT export_id, player_id, tournament_year FROM documents ANTI JOIN mistyped USING (export_id)
),
used AS (SELECT max(export_id) AS export_id, player_id, tournament_year FROM readable GROUP BY ALL),
entries AS (
    SELECT export_id, player_id, tournament_year, entry_index,
        try_cast(entry ->> 'id' AS BIGINT) AS chart_id,
        try_cast(entry ->> 'points' AS BIGINT) AS points,
        try_cast(entry ->> 'playstyle' AS BIGINT) AS playstyle,
        entry ->> 'title' AS title, entry ->> 'subtitle' AS subtitle, entry ->> 'artist' AS artist,
        entry ->> 'pack' AS pack, entry ->> 'stepartist' AS step_artist,
        entry ->> 'techDescription' AS tech_description, entry ->> 'difficulty' AS difficulty,
        try_cast(entry ->> 'meter' AS BIGINT) AS level,
        try_cast(entry ->> 'minBpm' AS DOUBLE) AS min_bpm,
        try_cast(entry ->> 'maxBpm' AS DOUBLE) AS max_bpm,
        try_cast(entry ->> 'isNoCmod' AS BOOLEAN) AS is_no_cmod,
        try_cast(entry ->> '$.topScore.points' AS BIGINT) AS top_points,
        coalesce(json_array_length(entry, '$.scores'), 0)::INT AS score_count
    FROM raw_entries SEMI JOIN readable USING (export_id)
),
plays AS (
    SELECT *, {_PLAY_DATE_SQL} AS score_date
    FROM (
        SELECT export_id, player_id, tournament_year, is_best,
            try_cast(entry ->> 'id' AS BIGINT) AS chart_id,
            try_cast(entry ->> 'meter' AS BIGINT) AS own_level,
            play ->> 'dateAdded' AS date_added,
            try_cast(play ->> 'clearType' AS BIGINT) AS clear_type,
            try_cast(play ->> 'fantasticPlus' AS BIGINT) AS fantastic_plus,
            try_cast(play ->> 'ex' AS BIGINT) AS ex,
            try_cast(play ->> 'points' AS BIGINT) AS points
        FROM raw_plays SEMI JOIN readable USING (export_id)
    )
    WHERE NOT is_best OR ex IS NOT NULL
),
counting AS (
    SELECT p.* FROM plays p SEMI JOIN used USING (export_id) LEFT JOIN seasons USING (tournament_year)
    WHERE end_date IS NULL OR score_date <= end_date
),
scores AS (SELECT * FROM counting WHERE NOT is_best),
best AS (SELECT * FROM counting WHERE is_best)"""
