"""Declared schemas, column lists and the title catalog.

Every job reads with an explicit schema or an explicit column list, so no
inference pass runs over the input and a missing field reads as null instead
of failing the projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten chess titles in the published gold column order.
TITLE_CODES = ["GM", "IM", "FM", "CM", "NM", "WGM", "WIM", "WFM", "WCM", "WNM"]

# Titles that only women can hold.
WOMEN_TITLES = ["WGM", "WIM", "WFM", "WCM", "WNM"]

# Game modes carried by a stats document.
MODES = ["blitz", "rapid", "bullet"]

_LAST = T.StructType(
    [
        T.StructField("rating", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("rd", T.LongType()),
    ]
)
_BEST = T.StructType(
    [
        T.StructField("rating", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("game", T.StringType()),
    ]
)
_RECORD = T.StructType(
    [
        T.StructField("win", T.LongType()),
        T.StructField("loss", T.LongType()),
        T.StructField("draw", T.LongType()),
    ]
)

MODE_STATS = T.StructType(
    [
        T.StructField("last", _LAST),
        T.StructField("best", _BEST),
        T.StructField("record", _RECORD),
    ]
)

# A landed stats snapshot (one document per requested username and capture).
STATS_SNAPSHOT = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("roster_title", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("snapshot_ts", T.LongType()),
        T.StructField("chess_blitz", MODE_STATS),
        T.StructField("chess_rapid", MODE_STATS),
        T.StructField("chess_bullet", MODE_STATS),
        T.StructField("fide", T.LongType()),
    ]
)

# The body of a stats response: the mode objects and an optional FIDE rating.
STATS_BODY = T.StructType(
    [
        T.StructField("chess_blitz", MODE_STATS),
        T.StructField("chess_rapid", MODE_STATS),
        T.StructField("chess_bullet", MODE_STATS),
        T.StructField("fide", T.LongType()),
    ]
)

# A landed profile document with its crawl metadata.
PROFILE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("roster_title", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("joined", T.LongType()),
        T.StructField("last_online", T.LongType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("league", T.StringType()),
    ]
)

# The profile fields the silver job consumes, in document order.
PROFILE_BODY = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("joined", T.LongType()),
        T.StructField("last_online", T.LongType()),
        T.StructField("is_streamer", T.BooleanType()),
    ]
)

# Profile fields kept in the encoded JSON document, in key order.
PROFILE_JSON_FIELDS = [
    "player_id",
    "country",
    "followers",
    "username",
    "title",
    "status",
    "joined",
    "last_online",
    "is_streamer",
]

# The body of a roster response.
ROSTER_BODY = T.StructType([T.StructField("players", T.ArrayType(T.StringType()))])

# Stats leaves lifted into silver: (mode, output suffix, path inside the mode).
SILVER_STATS_LEAVES = [
    ("blitz", "blitz_BestRating", "best.rating"),
    ("blitz", "blitz_lastRating", "last.rating"),
    ("blitz", "blitz_Wins", "record.win"),
    ("blitz", "blitz_Losses", "record.loss"),
    ("blitz", "blitz_Draws", "record.draw"),
    ("rapid", "rapid_BestRating", "best.rating"),
    ("rapid", "rapid_LastRating", "last.rating"),
    ("rapid", "rapid_Wins", "record.win"),
    ("rapid", "rapid_Losses", "record.loss"),
    ("rapid", "rapid_Draws", "record.draw"),
]

STATS_OUTPUT_COLUMNS = [name for _, name, _ in SILVER_STATS_LEAVES]

PROFILE_OUTPUT_COLUMNS = [
    "username",
    "player_id",
    "country",
    "followers",
    "title",
    "status",
    "joined",
    "last_online",
    "is_streamer",
]

# The 19 silver columns, join key first.
SILVER_COLUMNS = PROFILE_OUTPUT_COLUMNS + STATS_OUTPUT_COLUMNS

SILVER = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("joined", T.DateType()),
        T.StructField("last_online", T.DateType()),
        T.StructField("is_streamer", T.BooleanType()),
    ]
    + [T.StructField(name, T.LongType()) for name in STATS_OUTPUT_COLUMNS]
)

# The 16 gold columns in published order.
GOLD = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("avg_blitz_rating", T.DoubleType()),
        T.StructField("avg_rapid_rating", T.DoubleType()),
        T.StructField("total_players", T.LongType()),
    ]
    + [T.StructField(f"count_{code}", T.LongType()) for code in TITLE_CODES]
    + [
        T.StructField("top_player_name", T.StringType()),
        T.StructField("top_player_elo", T.IntegerType()),
    ]
)

GOLD_COLUMNS = [f.name for f in GOLD.fields]
