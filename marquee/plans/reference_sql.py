"""Shared pieces of the DuckDB reference SQL kept beside each job.

Each job module holds, as top-level constants, SQL that states what the job
returns over the source tables registered as views under their own names. The
tests run both and compare; the SQL is written independently of the Spark
plan (for documents, in the fan-out shape the Spark plan avoids).
"""

# Normalized catalogue views: ids trimmed and lower-cased.
CATALOG_CTES = """
WITH f AS (SELECT lower(trim(id)) AS id, title, description, rating, type, created, modified FROM film_work),
p AS (SELECT lower(trim(id)) AS id, full_name, modified FROM person),
g AS (SELECT lower(trim(id)) AS id, name, description, modified FROM genre),
pfw AS (SELECT lower(trim(film_work_id)) AS film_id, lower(trim(person_id)) AS person_id, role
        FROM person_film_work),
gfw AS (SELECT lower(trim(film_work_id)) AS film_id, lower(trim(genre_id)) AS genre_id FROM genre_film_work)
"""

# Saved cursors per feed (missing or null: the epoch).
CURSOR_CTES = """,
feeds AS (SELECT * FROM (VALUES ('movie_film_work_since'), ('movie_person_work_since'), ('movie_genre_since'),
          ('genre_film_work_since'), ('genre_genre_since'), ('person_film_work_since'),
          ('person_person_since')) t(feed)),
cur AS (SELECT feeds.feed, coalesce(CAST(s.state_value AS TIMESTAMPTZ), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS since
        FROM feeds LEFT JOIN sync_state s ON s.state_key = feeds.feed)
"""

# The seven change feeds as (feed, id, changed_at), each with its saved cursor.
FEED_ROWS_CTES = CURSOR_CTES + """,
feed_rows AS (
  SELECT 'movie_film_work_since' AS feed, f.id, f.modified AS changed_at FROM f, cur
   WHERE cur.feed = 'movie_film_work_since' AND f.modified >= cur.since
  UNION ALL
  SELECT 'movie_genre_since', gfw.film_id, min(g.modified) FROM g JOIN gfw ON gfw.genre_id = g.id, cur
   WHERE cur.feed = 'movie_genre_since' AND g.modified >= cur.since GROUP BY gfw.film_id
  UNION ALL
  SELECT 'movie_person_work_since', pfw.film_id, min(p.modified) FROM p JOIN pfw ON pfw.person_id = p.id, cur
   WHERE cur.feed = 'movie_person_work_since' AND p.modified >= cur.since GROUP BY pfw.film_id
  UNION ALL
  SELECT 'genre_genre_since', g.id, g.modified FROM g, cur
   WHERE cur.feed = 'genre_genre_since' AND g.modified >= cur.since
  UNION ALL
  SELECT 'genre_film_work_since', gfw.genre_id, min(f.modified) FROM f JOIN gfw ON gfw.film_id = f.id, cur
   WHERE cur.feed = 'genre_film_work_since' AND f.modified >= cur.since GROUP BY gfw.genre_id
  UNION ALL
  SELECT 'person_person_since', p.id, p.modified FROM p, cur
   WHERE cur.feed = 'person_person_since' AND p.modified >= cur.since
  UNION ALL
  SELECT 'person_film_work_since', pfw.person_id, min(f.modified) FROM f JOIN pfw ON pfw.film_id = f.id, cur
   WHERE cur.feed = 'person_film_work_since' AND f.modified >= cur.since GROUP BY pfw.person_id
)
"""

# Film rows with their credit and genre lists, in the fan-out shape: films joined
# to both link tables at once, lists recovered with DISTINCT aggregates.
FILM_LISTS_CTES = """,
fan AS (
  SELECT f.id, c.person_id, p.full_name, c.role, gl.genre_id, gg.name AS genre_name
    FROM f
    LEFT JOIN pfw c ON c.film_id = f.id
    LEFT JOIN p ON p.id = c.person_id
    LEFT JOIN gfw gl ON gl.film_id = f.id
    LEFT JOIN g gg ON gg.id = gl.genre_id
),
credit_rows AS (SELECT DISTINCT id, person_id, full_name, role FROM fan WHERE person_id IN (SELECT id FROM p)),
credit_agg AS (
  SELECT id,
         list({'id': person_id, 'name': full_name, 'role': role}
              ORDER BY person_id, full_name NULLS FIRST, role NULLS FIRST) AS persons,
         bool_or(role IS NULL OR role NOT IN ('actor', 'writer', 'director')) AS bad
    FROM credit_rows GROUP BY id
),
genre_rows AS (SELECT DISTINCT id, genre_id, genre_name FROM fan WHERE genre_id IN (SELECT id FROM g)),
genre_agg AS (
  SELECT id, list({'id': genre_id, 'name': genre_name} ORDER BY genre_id, genre_name NULLS FIRST) AS genres
    FROM genre_rows GROUP BY id
),
genre_names AS (
  SELECT id, list(genre_name ORDER BY genre_name) AS genre
    FROM (SELECT DISTINCT id, genre_name FROM genre_rows) GROUP BY id
),
fl AS (
  SELECT f.id, f.rating, f.title, f.description, f.modified,
         coalesce(ca.persons, []) AS persons,
         coalesce(ga.genres, []) AS genres,
         coalesce(gn.genre, []) AS genre,
         NOT coalesce(ca.bad, false) AS valid
    FROM f LEFT JOIN credit_agg ca ON ca.id = f.id LEFT JOIN genre_agg ga ON ga.id = f.id
    LEFT JOIN genre_names gn ON gn.id = f.id
),
docs AS (
  SELECT id, rating AS imdb_rating, genre, genres, title, description,
         list_transform(list_filter(persons, lambda x: x.role = 'director'), lambda x: x.name) AS director,
         list_transform(list_filter(persons, lambda x: x.role = 'actor'), lambda x: x.name) AS actors_names,
         list_transform(list_filter(persons, lambda x: x.role = 'writer'), lambda x: x.name) AS writers_names,
         list_transform(list_filter(persons, lambda x: x.role = 'actor'), lambda x: {'id': x.id, 'name': x.name}) AS actors,
         list_transform(list_filter(persons, lambda x: x.role = 'writer'), lambda x: {'id': x.id, 'name': x.name}) AS writers,
         modified
    FROM fl WHERE valid
)
"""

# Ids a first load selects, per collection: feeds from the epoch over existing entities.
FULL_BUILD_SELECTION_CTES = """,
sel_movies AS (
  SELECT id FROM f WHERE modified IS NOT NULL
  UNION SELECT gfw.film_id FROM gfw JOIN g ON g.id = gfw.genre_id WHERE g.modified IS NOT NULL
  UNION SELECT pfw.film_id FROM pfw JOIN p ON p.id = pfw.person_id WHERE p.modified IS NOT NULL
),
sel_genres AS (
  SELECT id FROM g WHERE modified IS NOT NULL
  UNION SELECT gfw.genre_id FROM gfw JOIN f ON f.id = gfw.film_id WHERE f.modified IS NOT NULL
),
sel_persons AS (
  SELECT id FROM p WHERE modified IS NOT NULL
  UNION SELECT pfw.person_id FROM pfw JOIN f ON f.id = pfw.film_id WHERE f.modified IS NOT NULL
),
genre_docs AS (
  SELECT g.id, g.name, g.description, coalesce(l.film_ids, []) AS film_ids
    FROM g LEFT JOIN (SELECT genre_id, list(film_id ORDER BY film_id) AS film_ids
                        FROM (SELECT DISTINCT genre_id, film_id FROM gfw) GROUP BY genre_id) l ON l.genre_id = g.id
   WHERE g.name IS NOT NULL AND g.id IN (SELECT id FROM sel_genres)
),
person_docs AS (
  SELECT p.id, p.full_name AS name, coalesce(r.role, []) AS role, coalesce(fi.film_ids, []) AS film_ids
    FROM p
    LEFT JOIN (SELECT person_id, list(role ORDER BY role) AS role
                 FROM (SELECT DISTINCT person_id, role FROM pfw WHERE role IS NOT NULL) GROUP BY person_id) r
           ON r.person_id = p.id
    LEFT JOIN (SELECT person_id, list(film_id ORDER BY film_id) AS film_ids
                 FROM (SELECT DISTINCT person_id, film_id FROM pfw) GROUP BY person_id) fi ON fi.person_id = p.id
   WHERE p.full_name IS NOT NULL AND p.id NOT IN (SELECT person_id FROM pfw WHERE role IS NULL)
     AND p.id IN (SELECT id FROM sel_persons)
),
movie_docs AS (SELECT * FROM docs WHERE id IN (SELECT id FROM sel_movies))
"""
