"""Match documents: nested results, batting and bowling arrays flattened into two
dimensions and two facts, plus reports over them.

Each source row holds one element of a JSON array: a sequence number and an array of
records. Records are flattened with ``inline``/``posexplode`` (no driver-side loops);
the pairing text 'team1 Vs team2' is resolved to a match id through a lookup in which
the last match between two teams wins.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.cleanse import BATTER_NAME_TOKENS, PLAYER_NAME_TOKENS, flag_non_empty, scrub_text
from martkit.operators.lookup import map_lookup, symmetric_pair_lookup
from martkit.session import output_path
from martkit.sources.catalog import create_namespace, store_result_counted
from martkit.sources.readers import cast_by_position, read_json_elements, read_json_envelopes, read_json_records, read_table
from martkit.sources.schemas import BATTING_SCHEMA, BOWLING_SCHEMA, MATCH_RESULTS_SCHEMA, PLAYER_SCHEMA
from martkit.sources.versions import replace_folder
from martkit.sources.writers import write_csv

MATCH_FIELDS = ("team1", "team2", "winner", "margin", "ground", "matchDate")
BATTING_FIELDS = ("match", "teamInnings", "battingPos", "batsmanName", "runs", "balls", "4s", "6s", "SR")
BOWLING_FIELDS = (
    "match", "bowlingTeam", "bowlerName", "overs", "maiden", "runs", "wickets", "economy",
    "0s", "4s", "6s", "wides", "noBalls",
)
PLAYER_FIELDS = ("name", "team", "battingStyle", "bowlingStyle", "playingRole", "description")


def _q(name: str):
    return F.col(f"`{name}`")


def match_summary_dim(results: DataFrame) -> DataFrame:
    """One row per match entry over all documents, fields copied as text, scorecard as match_id."""
    return results.select(F.inline("matchSummary")).select(
        *[_q(c) for c in MATCH_FIELDS], F.col("scorecard").alias("match_id")
    )


def match_pair_lookup(results: DataFrame) -> DataFrame:
    """'team1 Vs team2' and 'team2 Vs team1' -> match id of the last entry in source order."""
    entries = results.select("seq", F.posexplode("matchSummary").alias("pos", "m")).select(
        "seq", "pos", "m.team1", "m.team2", "m.scorecard"
    )
    return symmetric_pair_lookup(entries, "team1", "team2", "scorecard", [F.col("seq"), F.col("pos")])


def batting_fact(innings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Batter innings with an out flag, cleaned name and match id; the dismissal text is dropped."""
    flagged = innings.select(
        *[
            scrub_text("batsmanName", BATTER_NAME_TOKENS).alias("batsmanName") if c == "batsmanName" else _q(c)
            for c in BATTING_FIELDS
        ],
        flag_non_empty("dismissal", "out", "not_out").alias("out_not_out"),
    )
    return map_lookup(flagged, "match", lookup, "match_key", "match_id")


def bowling_fact(innings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bowler innings with the match id; every field, names included, unchanged."""
    return map_lookup(innings.select(*[_q(c) for c in BOWLING_FIELDS]), "match", lookup, "match_key", "match_id")


def players_dim(players: DataFrame) -> DataFrame:
    """Players with names cleaned of stray encoding characters; other fields unchanged."""
    return players.select(
        scrub_text("name", PLAYER_NAME_TOKENS).alias("name"), *[_q(c) for c in PLAYER_FIELDS[1:]]
    )


def batting_unmatched(batting: DataFrame) -> DataFrame:
    """Match texts of batting rows that found no match id, with how many rows carry each."""
    return batting.where(F.col("match_id").isNull()).groupBy("match").agg(F.count(F.lit(1)).alias("entries"))


def _integer_text(c: str):
    text = F.trim(F.col(c))
    return F.when(text.rlike("^[+-]?[0-9]+$"), F.expr(f"try_cast(trim(`{c}`) AS BIGINT)"))


def batting_leaderboard(batting: DataFrame) -> DataFrame:
    """Innings, runs, balls, dismissals and strike rate per (batter, team innings)."""
    agg = batting.groupBy("batsmanName", "teamInnings").agg(
        F.count(F.lit(1)).alias("innings"),
        F.coalesce(F.sum(_integer_text("runs")), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.sum(_integer_text("balls")), F.lit(0)).cast("bigint").alias("balls"),
        F.count_if(F.col("out_not_out") == "out").alias("outs"),
    )
    return agg.withColumn(
        "strike_rate", F.when(F.col("balls") != 0, F.col("runs").cast("double") * 100.0 / F.col("balls"))
    )


def player_report(players: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Batting and bowling record of every player, by name and team.

    Takes the player dimension and both facts. Innings belong to the player whose name and team
    equal theirs after both names are cleaned alike; players without any have zeros. An average is
    null without dismissals or wickets.
    """
    clean = lambda name: scrub_text(name, PLAYER_NAME_TOKENS)
    innings = batting.withColumn("batsmanName", clean("batsmanName"))
    bats = batting_leaderboard(innings).withColumnsRenamed({"batsmanName": "__batter", "teamInnings": "__batting_team"})
    bowls = bowling.groupBy(clean("bowlerName").alias("__bowler"), F.col("bowlingTeam").alias("__bowling_team")).agg(
        F.count(F.lit(1)).alias("spells"),
        F.coalesce(F.sum(_integer_text("runs")), F.lit(0)).alias("runs_conceded"),
        F.coalesce(F.sum(_integer_text("wickets")), F.lit(0)).alias("wickets"),
    )
    found = (
        players.select("name", "team").distinct()
        .join(bats, (F.col("name") == F.col("__batter")) & (F.col("team") == F.col("__batting_team")), "left")
        .join(bowls, (F.col("name") == F.col("__bowler")) & (F.col("team") == F.col("__bowling_team")), "left")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    average = lambda runs, per: F.when(F.col(per) > 0, F.col(runs).cast("double") / F.col(per))
    return found.select(
        "name", "team", *map(count, ("innings", "runs", "balls", "outs")), "strike_rate",
        average("runs", "outs").alias("batting_average"),
        *map(count, ("spells", "runs_conceded", "wickets")),
        average("runs_conceded", "wickets").alias("bowling_average"),
    )


@dataclass(frozen=True)
class MatchSources:
    """Match results as documents in their order; batting and bowling innings and players as rows."""

    results: DataFrame
    batting: DataFrame
    bowling: DataFrame
    players: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, source_dir: str) -> MatchSources:
        """The four document sets of a folder of tables, typed by their declared schemas."""
        table = lambda name, ddl: cast_by_position(read_table(spark, source_dir, name), ddl)
        return cls(
            table("match_results", MATCH_RESULTS_SCHEMA),
            table("batting_summary", BATTING_SCHEMA).select(F.inline("battingSummary")),
            table("bowling_summary", BOWLING_SCHEMA).select(F.inline("bowlingSummary")),
            table("player_info", PLAYER_SCHEMA),
        )

    @classmethod
    def from_json(cls, spark: SparkSession, results: str, batting: str, bowling: str, players: str) -> MatchSources:
        """The document sets as files, each holding a JSON array.

        The order of match results decides which match two teams' innings refer to: elements
        follow each other by their ``seq`` if they have one, else by file name and place.
        """
        documents = read_json_elements(spark, results, MATCH_RESULTS_SCHEMA)
        order = F.struct(F.col("seq"), F.col("file"), F.col("place"))
        return cls(
            documents.select(order.alias("seq"), "matchSummary"),
            read_json_envelopes(spark, batting, BATTING_SCHEMA, "battingSummary"),
            read_json_envelopes(spark, bowling, BOWLING_SCHEMA, "bowlingSummary"),
            read_json_records(spark, players, PLAYER_SCHEMA),
        )

    def outputs(self) -> dict[str, DataFrame]:
        """The two dimensions and two facts, by their published names."""
        lookup = match_pair_lookup(self.results)
        return {
            "dim_match_summary": match_summary_dim(self.results),
            "fact_batting_summary": batting_fact(self.batting, lookup),
            "fact_bowling_summary": bowling_fact(self.bowling, lookup),
            "dim_players": players_dim(self.players),
        }


def _store_all(outputs: dict[str, DataFrame], store: Callable[[str, DataFrame], int]) -> list[tuple[str, int]]:
    """Store independent outputs at the same time, so that their tasks share the executors."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        return list(pool.map(lambda item: (item[0], store(*item)), outputs.items()))


def replace_csv(df: DataFrame, path: str) -> tuple[str, int]:
    """Store ``df`` as CSV with a header in place of an earlier version; return (folder, rows)."""
    return replace_folder(df.sparkSession, path, lambda folder: write_csv(df, folder))


def documents_to_csv(src: MatchSources, out_dir: str) -> DataFrame:
    """Write the two dimensions and two facts as CSV with headers, replacing earlier ones; report rows written."""
    report = _store_all(src.outputs(), lambda name, df: replace_csv(df, f"{out_dir.rstrip('/')}/{name}")[1])
    return src.results.sparkSession.createDataFrame(report, "output_name string, rows bigint")


def documents_to_tables(src: MatchSources, namespace: str = "matches") -> DataFrame:
    """Store the two dimensions and two facts as tables, replacing earlier ones; report each player's record."""
    spark = src.results.sparkSession
    create_namespace(spark, namespace)
    _store_all(src.outputs(), lambda name, df: store_result_counted(df, namespace, name)[1])
    stored = lambda name: spark.table(f"`{namespace}`.`{name}`")
    return player_report(stored("dim_players"), stored("fact_batting_summary"), stored("fact_bowling_summary"))


# ---- entry points over a folder of source tables -------------------------------------


def _stored_csv(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as CSV with a header, and return it."""
    replace_csv(df, output_path(df.sparkSession, "match_csv", name))
    return df


def _batting(spark: SparkSession, source_dir: str) -> DataFrame:
    src = MatchSources.from_tables(spark, source_dir)
    return batting_fact(src.batting, match_pair_lookup(src.results))


def match_summary_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_csv(match_summary_dim(MatchSources.from_tables(spark, source_dir).results), "dim_match_summary")


def match_pair_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_pair_lookup(MatchSources.from_tables(spark, source_dir).results)


def batting_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_csv(_batting(spark, source_dir), "fact_batting_summary")


def bowling_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = MatchSources.from_tables(spark, source_dir)
    return _stored_csv(bowling_fact(src.bowling, match_pair_lookup(src.results)), "fact_bowling_summary")


def players_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_csv(players_dim(MatchSources.from_tables(spark, source_dir).players), "dim_players")


def documents_to_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return documents_to_csv(MatchSources.from_tables(spark, source_dir), output_path(spark, "match_csv"))


def batting_unmatched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return batting_unmatched(_batting(spark, source_dir))


def batting_leaderboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return batting_leaderboard(_batting(spark, source_dir))


# ---- expected-result SQL (DuckDB dialect) ----------------------------------------------------

MATCH_SUMMARY_DIM_SQL = """
SELECT e.team1, e.team2, e.winner, e.margin, e.ground, e.matchDate, e.scorecard AS match_id
FROM (SELECT unnest(matchSummary) AS e FROM match_results)
"""

MATCH_PAIR_LOOKUP_SQL = """
WITH e AS (
  SELECT seq, pos, m.team1 AS t1, m.team2 AS t2, m.scorecard AS sc
  FROM (SELECT seq, unnest(matchSummary) AS m, unnest(range(len(matchSummary))) AS pos FROM match_results)),
k AS (
  SELECT t1 || ' Vs ' || t2 AS match_key, sc, seq, pos FROM e WHERE t1 IS NOT NULL AND t2 IS NOT NULL
  UNION ALL
  SELECT t2 || ' Vs ' || t1, sc, seq, pos FROM e WHERE t1 IS NOT NULL AND t2 IS NOT NULL)
SELECT match_key, arg_max(sc, seq * 1000000 + pos) AS match_id FROM k GROUP BY match_key
"""

_LOOKUP_CTE = "lk AS (" + MATCH_PAIR_LOOKUP_SQL.strip() + ")"

BATTING_FACT_SQL = f"""
WITH {_LOOKUP_CTE},
b AS (SELECT unnest(battingSummary) AS r FROM batting_summary)
SELECT r.match, r.teamInnings, r.battingPos,
       replace(replace(r.batsmanName, 'â€', ''), chr(160), '') AS batsmanName,
       r.runs, r.balls, r."4s", r."6s", r.SR,
       CASE WHEN length(r.dismissal) > 0 THEN 'out' ELSE 'not_out' END AS out_not_out,
       lk.match_id
FROM b LEFT JOIN lk ON r.match = lk.match_key
"""

BOWLING_FACT_SQL = f"""
WITH {_LOOKUP_CTE},
b AS (SELECT unnest(bowlingSummary) AS r FROM bowling_summary)
SELECT r.match, r.bowlingTeam, r.bowlerName, r.overs, r.maiden, r.runs, r.wickets, r.economy, r."0s", r."4s",
       r."6s", r.wides, r.noBalls, lk.match_id
FROM b LEFT JOIN lk ON r.match = lk.match_key
"""

PLAYERS_DIM_SQL = """
SELECT replace(replace(replace(name, 'â€', ''), '†', ''), chr(160), '') AS name, team, battingStyle, bowlingStyle,
       playingRole, description
FROM player_info
"""

BATTING_UNMATCHED_SQL = f"""
WITH f AS ({BATTING_FACT_SQL})
SELECT match, CAST(count(*) AS BIGINT) AS entries FROM f WHERE match_id IS NULL GROUP BY match
"""

BATTING_LEADERBOARD_SQL = f"""
WITH f AS ({BATTING_FACT_SQL}),
g AS (
  SELECT batsmanName, teamInnings, count(*) AS innings,
         coalesce(sum(CASE WHEN regexp_full_match(trim(runs, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(runs, ' ') AS BIGINT) END), 0) AS runs,
         coalesce(sum(CASE WHEN regexp_full_match(trim(balls, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(balls, ' ') AS BIGINT) END), 0) AS balls,
         count(*) FILTER (WHERE out_not_out = 'out') AS outs
  FROM f GROUP BY 1, 2)
SELECT batsmanName, teamInnings, CAST(innings AS BIGINT) AS innings, CAST(runs AS BIGINT) AS runs,
       CAST(balls AS BIGINT) AS balls, CAST(outs AS BIGINT) AS outs,
       CASE WHEN balls != 0 THEN CAST(runs AS DOUBLE) * 100.0 / balls END AS strike_rate
FROM g
"""

DOCUMENTS_TO_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (
        ("dim_match_summary", MATCH_SUMMARY_DIM_SQL),
        ("fact_batting_summary", BATTING_FACT_SQL),
        ("fact_bowling_summary", BOWLING_FACT_SQL),
        ("dim_players", PLAYERS_DIM_SQL),
    )
)
