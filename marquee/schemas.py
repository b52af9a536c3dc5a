"""Fixed schemas of the source tables and of the three document collections.

Schemas are never inferred: every reader passes one of these to
``spark.read.schema``. The allowed-field sets mirror the strict index
mappings, which reject a document carrying any field they do not declare.
"""

from __future__ import annotations

from pyspark.sql import types as T

FILM_WORK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

PERSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

GENRE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

PERSON_FILM_WORK = T.StructType(
    [
        T.StructField("film_work_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

GENRE_FILM_WORK = T.StructType(
    [
        T.StructField("film_work_id", T.StringType()),
        T.StructField("genre_id", T.StringType()),
    ]
)

SYNC_STATE = T.StructType(
    [
        T.StructField("state_key", T.StringType()),
        T.StructField("state_value", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

INDEX_LOG = T.StructType(
    [
        T.StructField("seq_no", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DELETION_LOG = T.StructType(
    [
        T.StructField("deletion_no", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("deleted_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMAS = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "sync_state": SYNC_STATE,
    "index_log": INDEX_LOG,
    "deletion_log": DELETION_LOG,
}

ID_NAME = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
ID_NAME_ROLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

MOVIE_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("imdb_rating", T.DoubleType()),
        T.StructField("genre", T.ArrayType(T.StringType())),
        T.StructField("genres", T.ArrayType(ID_NAME)),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("director", T.ArrayType(T.StringType())),
        T.StructField("actors_names", T.ArrayType(T.StringType())),
        T.StructField("writers_names", T.ArrayType(T.StringType())),
        T.StructField("actors", T.ArrayType(ID_NAME)),
        T.StructField("writers", T.ArrayType(ID_NAME)),
    ]
)

GENRE_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("film_ids", T.ArrayType(T.StringType())),
    ]
)

PERSON_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.ArrayType(T.StringType())),
        T.StructField("film_ids", T.ArrayType(T.StringType())),
    ]
)

DOCUMENT_SCHEMAS = {"movies": MOVIE_DOCUMENT, "genres": GENRE_DOCUMENT, "persons": PERSON_DOCUMENT}

# Top-level fields each strict index mapping declares.
ALLOWED_FIELDS = {
    "movies": [
        "id",
        "imdb_rating",
        "genre",
        "genres",
        "title",
        "description",
        "director",
        "actors_names",
        "writers_names",
        "actors",
        "writers",
    ],
    "genres": ["id", "name", "description", "film_ids"],
    "persons": ["id", "name", "role", "film_ids"],
}

# Nested object lists of the movies mapping and the fields their objects declare.
NESTED_ALLOWED_FIELDS = {"genres": ["id", "name"], "actors": ["id", "name"], "writers": ["id", "name"]}

# Text (analyzed) fields per index; dotted names are fields of nested objects.
TEXT_FIELDS = {
    "movies": [
        "title",
        "description",
        "director",
        "actors_names",
        "writers_names",
        "actors.name",
        "writers.name",
    ],
    "genres": ["name", "description"],
    "persons": ["name", "role"],
}

# Keyword (exact-value) fields per index; ``title.raw`` is the unanalyzed title.
KEYWORD_FIELDS = {
    "movies": ["id", "title.raw", "genre", "genres.id", "genres.name", "actors.id", "writers.id"],
    "genres": ["id", "film_ids"],
    "persons": ["id", "film_ids"],
}

# The three credit roles a movie document understands.
KNOWN_ROLES = ["actor", "writer", "director"]
