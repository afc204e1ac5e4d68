"""Schemas of the raw film document and of the flat catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# Separator used when multi-valued attributes are stored as one string.
SEP = "|"

# Value stored in `director` when a film has no usable director.
UNKNOWN_DIRECTOR = "Unknown"

GENRE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("logo_path", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])

COUNTRY = T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("name", T.StringType()),
])

LANGUAGE = T.StructType([
    T.StructField("english_name", T.StringType()),
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("name", T.StringType()),
])

COLLECTION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
])

CAST_MEMBER = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("cast_id", T.LongType()),
    T.StructField("character", T.StringType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("gender", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("order", T.LongType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("profile_path", T.StringType()),
])

CREW_MEMBER = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("gender", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("profile_path", T.StringType()),
])

CREDITS = T.StructType([
    T.StructField("cast", T.ArrayType(CAST_MEMBER)),
    T.StructField("crew", T.ArrayType(CREW_MEMBER)),
])

# The raw film document: the details object with its credits nested under
# `credits`.  Every field is nullable; unknown keys are ignored on read and a
# mistyped field becomes NULL without touching its neighbours.
RAW_FILM = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("belongs_to_collection", COLLECTION),
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("homepage", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("production_companies", T.ArrayType(COMPANY)),
    T.StructField("production_countries", T.ArrayType(COUNTRY)),
    T.StructField("release_date", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("spoken_languages", T.ArrayType(LANGUAGE)),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("credits", CREDITS),
])

# Raw fields the catalogue never carries.
UNUSED_RAW_FIELDS = ("adult", "imdb_id", "original_title", "video", "homepage")

# The flat catalogue, in stored column order; release_year is the partition key.
CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("belongs_to_collection", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("budget_musd", T.DoubleType()),
    T.StructField("revenue_musd", T.DoubleType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("overview", T.StringType()),
    T.StructField("spoken_languages", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("cast_size", T.IntegerType()),
    T.StructField("director", T.StringType()),
    T.StructField("crew_size", T.IntegerType()),
    T.StructField("profit", T.LongType()),
    T.StructField("roi", T.DoubleType()),
    T.StructField("release_year", T.IntegerType()),
])

CATALOG_COLUMNS = tuple(f.name for f in CATALOG.fields)

# Landed batch lines: one row per line of a newline-delimited JSON file.
FILM_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
