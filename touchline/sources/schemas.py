"""Declared schemas of the input tables.

Dirty columns (dates and scores of the history tables, player values, feed scores)
are declared as text and parsed by the cleaning jobs, never by the reader.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
          "STRING": StringType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampNTZType(), "DATE": DateType()}


def schema_from(columns: str) -> StructType:
    """Schema from ``"name TYPE, name TYPE, ..."`` (all columns nullable)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SCHEMAS: dict[str, StructType] = {
    "results": schema_from(
        "row_id BIGINT, date STRING, home_team STRING, away_team STRING, home_score STRING, "
        "away_score STRING, tournament STRING, city STRING, country STRING, neutral BOOLEAN"),
    "goalscorers": schema_from(
        "date STRING, home_team STRING, away_team STRING, team STRING, scorer STRING, "
        "minute DOUBLE, own_goal STRING, penalty STRING"),
    "shootouts": schema_from(
        "date STRING, home_team STRING, away_team STRING, winner STRING, first_shooter STRING"),
    "group_teams": schema_from("group_id STRING, team STRING, seed INT"),
    "score_feed": schema_from(
        "feed_id BIGINT, group_id STRING, team1 STRING, team2 STRING, score STRING, "
        "received_at TIMESTAMP"),
    "tickets": schema_from(
        "ticket_id STRING, category STRING, holder_name STRING, issued_at TIMESTAMP, price DOUBLE"),
    "ticket_scans": schema_from(
        "scan_id BIGINT, barcode STRING, gate STRING, scanned_at TIMESTAMP"),
    "players": schema_from(
        "ID BIGINT, Name STRING, Age DOUBLE, Nationality STRING, Club STRING, Position STRING, "
        "Value STRING, Finishing DOUBLE, ShortPassing DOUBLE, Dribbling DOUBLE, SprintSpeed DOUBLE, "
        "Strength DOUBLE, Stamina DOUBLE, Interceptions DOUBLE, StandingTackle DOUBLE"),
    "rating_panel": schema_from(
        "Id STRING, split STRING, player_id STRING, match_id STRING, player_name STRING, "
        "team STRING, opponent STRING, venue STRING, position STRING, jersey_number INT, age INT, "
        "goals INT, assists INT, shots INT, passes INT, tackles INT, saves INT, "
        "minutes_played DOUBLE, stamina_score DOUBLE, market_value_eur DOUBLE, height_cm DOUBLE, "
        "xg DOUBLE, pass_accuracy DOUBLE, distance_km DOUBLE, top_speed_kmh DOUBLE, "
        "performance_score DOUBLE, offensive_contribution DOUBLE, defensive_contribution DOUBLE, "
        "possession_impact DOUBLE, pressure_resistance DOUBLE, creativity_score DOUBLE, "
        "consistency_score DOUBLE, clutch_performance_score DOUBLE, player_rating DOUBLE"),
    "rating_solution": schema_from("Id STRING, player_rating DOUBLE, Usage STRING"),
    "rosters": schema_from(
        "player_id BIGINT, team_id BIGINT, team STRING, slot INT, name STRING, position STRING, "
        "base_attack INT, base_defense INT, jersey_number INT, stamina DOUBLE, is_active BOOLEAN, "
        "subs_used INT"),
    "match_events": schema_from(
        "event_id BIGINT, match_id BIGINT, seq INT, home_team STRING, away_team STRING, "
        "event_type STRING, minute INT, team STRING, player STRING, outcome_text STRING, "
        "kick_round INT, kick_scored BOOLEAN, event_time TIMESTAMP, ingested_at TIMESTAMP"),
}
