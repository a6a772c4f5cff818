"""Reference SQL for the catalogue's queries, written for DuckDB.

Each constant states, in plain SQL over the raw tables ``titles``,
``episode_links``, ``episode_ratings`` and ``rating_updates``, what one query
returns with its default parameters.  The test suite runs these statements
with DuckDB over the same files and compares them with the Spark jobs.  They
are a specification, not an execution path: the jobs never run them.

Queries whose answer is approximate or not fixed (sketches, model fits,
writers) have no entry here; their tests check bounds and laws.  The
streaming jobs have entries for their final result once every file has been
read.
"""

from __future__ import annotations

from decimal import Decimal

from reelframe.functions.labels import rating_bands
from reelframe.functions.parsing import MISSING_TOKENS

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"
_TOKENS = ", ".join(f"'{t}'" for t in ("", *MISSING_TOKENS))


def _dbl(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_DEC}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _int(c: str, t: str = "INTEGER") -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{_INT}') THEN TRY_CAST(trim({c}) AS {t}) "
            f"WHEN regexp_full_match(trim({c}), '{_DEC}') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS {t}) END)")


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _nn(c: str) -> str:
    return f"NULLIF({c}, '\\N')"


_BASE = {
    "typed_titles": f"""
SELECT tconst AS r_tconst, titleType AS r_titleType, primaryTitle AS r_primaryTitle,
       startYear AS r_startYear, runtimeMinutes AS r_runtimeMinutes, genres AS r_genres,
       averageRating AS r_averageRating, numVotes AS r_numVotes,
       {_tok('tconst')} AS tconst, {_tok('titleType')} AS titleType,
       {_tok('primaryTitle')} AS primaryTitle, {_int(_tok('startYear'))} AS startYear,
       {_dbl(_tok('runtimeMinutes'))} AS runtimeMinutes, {_tok('genres')} AS genres,
       {_dbl(_tok('averageRating'))} AS averageRating, {_int(_tok('numVotes'), 'BIGINT')} AS numVotes
FROM titles""",
    "clean_titles": """
SELECT tconst, titleType, primaryTitle, startYear, runtimeMinutes, genres, averageRating, numVotes
FROM typed_titles
WHERE startYear IS NOT NULL AND averageRating IS NOT NULL AND genres IS NOT NULL""",
    "typed_links": f"""
SELECT tconst AS r_tconst, parentTconst AS r_parentTconst, seasonNumber AS r_seasonNumber,
       episodeNumber AS r_episodeNumber,
       {_nn('tconst')} AS episodeTconst, {_nn('parentTconst')} AS parentTconst,
       {_int(_nn('seasonNumber'))} AS seasonNumber, {_int(_nn('episodeNumber'))} AS episodeNumber
FROM episode_links""",
    "clean_links": """
SELECT episodeTconst, parentTconst, seasonNumber, episodeNumber FROM typed_links
WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL""",
    "typed_ratings": f"""
SELECT series_primaryTitle, {_int('seasonNumber')} AS seasonNumber,
       {_int('episodeNumber')} AS episodeNumber, {_dbl('episode_averageRating')} AS episode_averageRating,
       {_int('episode_numVotes', 'BIGINT')} AS episode_numVotes
FROM episode_ratings""",
    "reports": """
SELECT update_id, tconst, averageRating, numVotes,
       timezone('UTC', observed_at) AS observed_at, timezone('UTC', arrived_at) AS arrived_at
FROM rating_updates
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY arrived_at) = 1""",
    "swe": """
SELECT tconst, primaryTitle, startYear, runtimeMinutes, genres, averageRating, numVotes
FROM clean_titles c
WHERE titleType = 'tvSeries'
  AND tconst IN (SELECT parentTconst FROM clean_links WHERE episodeTconst IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY primaryTitle NULLS FIRST,
        startYear NULLS FIRST, runtimeMinutes NULLS FIRST, genres NULLS FIRST,
        averageRating NULLS FIRST, numVotes NULLS FIRST) = 1""",
    "catalog_names": """
SELECT DISTINCT primaryTitle AS series FROM swe
WHERE primaryTitle IS NOT NULL
  AND primaryTitle IN (SELECT series_primaryTitle FROM episode_ratings)""",
    "catalog": """
SELECT series, series = (SELECT series FROM catalog_names
                         ORDER BY CASE series WHEN 'Game of Thrones' THEN 0
                                  WHEN 'Breaking Bad' THEN 1 ELSE 2 END, series
                         LIMIT 1) AS is_default
FROM catalog_names""",
    "summary": """
SELECT s.primaryTitle AS series, s.tconst, s.averageRating AS rating, s.numVotes AS votes
FROM swe s WHERE s.primaryTitle IN (SELECT series FROM catalog)
QUALIFY row_number() OVER (PARTITION BY s.primaryTitle ORDER BY s.tconst) = 1""",
    "rated": """
SELECT series_primaryTitle AS series, seasonNumber AS season, episodeNumber AS episode,
       episode_averageRating AS rating, episode_numVotes AS votes,
       CASE WHEN episode_averageRating >= 7.0 THEN 'Alto'
            WHEN episode_averageRating >= 4.0 AND episode_averageRating <= 6.9 THEN 'Normal'
            ELSE 'Bajo' END AS category
FROM typed_ratings
WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL AND episode_averageRating IS NOT NULL
  AND series_primaryTitle IN (SELECT series FROM catalog)""",
    "rated_pos": """
SELECT *, CAST(row_number() OVER (PARTITION BY series, season
               ORDER BY episode, rating, votes NULLS LAST) - 1 AS INTEGER) AS position
FROM rated""",
    "segments": """
SELECT b.series, b.season, b.position AS to_position, a.episode AS from_episode,
       b.episode AS to_episode, a.rating AS from_rating, b.rating AS to_rating, b.category
FROM rated_pos b JOIN rated_pos a
  ON a.series = b.series AND a.season = b.season AND a.position = b.position - 1""",
    "pairs": """
SELECT startYear AS year, titleType, unnest(string_split(genres, ',')) AS genre, averageRating,
       numVotes
FROM clean_titles""",
    "band_pairs": """
SELECT unnest(string_split(genres, ',')) AS genre FROM clean_titles
WHERE averageRating >= 7.1 AND averageRating <= 8.0""",
    "band_defaults": """
SELECT genre FROM (SELECT DISTINCT genre FROM band_pairs ORDER BY genre LIMIT 5)
WHERE (SELECT count(DISTINCT genre) FROM band_pairs) >= 3""",
    "dedup_titles": """
SELECT * FROM clean_titles
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST,
                           averageRating DESC NULLS LAST, titleType NULLS LAST, primaryTitle NULLS LAST,
                           startYear NULLS LAST, runtimeMinutes NULLS LAST, genres NULLS LAST) = 1""",
    "latest": """
SELECT tconst,
       arg_max(averageRating, (observed_at, arrived_at, update_id))
         FILTER (WHERE averageRating IS NOT NULL) AS rating,
       arg_max(numVotes, (observed_at, arrived_at, update_id))
         FILTER (WHERE numVotes IS NOT NULL) AS votes,
       max(observed_at) AS last_observed_at, count(*) AS n_reports
FROM reports GROUP BY tconst""",
}

# Dependency order of the shared views above.
_ORDER = ["typed_titles", "clean_titles", "typed_links", "clean_links", "typed_ratings", "reports",
          "swe", "catalog_names", "catalog", "summary", "rated", "rated_pos", "segments", "pairs",
          "band_pairs", "band_defaults", "dedup_titles", "latest"]
_DEPS = {
    "clean_titles": ["typed_titles"], "clean_links": ["typed_links"],
    "swe": ["clean_titles", "clean_links"], "catalog_names": ["swe"], "catalog": ["catalog_names"],
    "summary": ["swe", "catalog"], "rated": ["typed_ratings", "catalog"], "rated_pos": ["rated"],
    "segments": ["rated_pos"], "pairs": ["clean_titles"], "band_pairs": ["clean_titles"],
    "band_defaults": ["band_pairs"], "dedup_titles": ["clean_titles"], "latest": ["reports"],
}


def _with(uses: list[str], body: str) -> str:
    need: set[str] = set()

    def add(name: str) -> None:
        if name in need:
            return
        need.add(name)
        for dep in _DEPS.get(name, []):
            add(dep)

    for name in uses:
        add(name)
    ctes = ",\n".join(f"{n} AS ({_BASE[n]})" for n in _ORDER if n in need)
    return f"WITH {ctes}\n{body}"


def _fmt1(x: str) -> str:
    return f"printf('%.1f', {x})"


def _thousands(x: str) -> str:
    return f"coalesce(format('{{:,}}', {x}), 'unknown')"


_WIDTHS = [Decimal(m).scaleb(e) for e in range(-6, 9) for m in (1, 2, 5)]
_CANDS = ", ".join(f"({w}::DECIMAL(19,6), {1 / w}::DECIMAL(17,9))" for w in _WIDTHS)


def _hist(group: str | None) -> str:
    g = f"{group}, " if group else ""
    width = "CAST(w AS DOUBLE) AS width, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    gb = f"GROUP BY {group}" if group else ""
    return f"""
vals AS (SELECT {g}CAST(averageRating AS DECIMAL(19,6)) AS v FROM src),
mm AS (SELECT {g}min(v) AS lo, max(v) AS hi FROM vals {gb}),
cands(w, inv) AS (VALUES {_CANDS}),
chosen AS (SELECT {g}CASE WHEN lo = hi THEN 1::DECIMAL(19,6) ELSE
             (SELECT min(w) FROM cands WHERE floor(hi * inv) - floor(lo * inv) + 1 <= 20) END AS w,
           CASE WHEN lo = hi THEN 1::DECIMAL(17,9) ELSE
             (SELECT max(inv) FROM cands WHERE floor(hi * inv) - floor(lo * inv) + 1 <= 20) END AS inv
           FROM mm),
binned AS (SELECT {g}w, CAST(floor(v * inv) AS BIGINT) AS k FROM vals JOIN chosen {on})
SELECT {g}{width}CAST(k * w AS DOUBLE) AS bin_start,
       CAST((k + 1) * w AS DOUBLE) AS bin_end, count(*) AS n_titles
FROM binned GROUP BY ALL"""


_BAND_CASE = "CASE " + " ".join(
    f"WHEN averageRating >= {lo} AND averageRating <= {hi} THEN '{label}'"
    for label, lo, hi in rating_bands()) + " END"

LOAD_TITLES_SQL = _with(["clean_titles"], "SELECT * FROM clean_titles")
LOAD_EPISODE_LINKS_SQL = _with(["clean_links"], "SELECT * FROM clean_links")
LOAD_EPISODE_RATINGS_SQL = _with(["typed_ratings"], "SELECT * FROM typed_ratings")

QUARANTINE_TITLES_SQL = _with(["typed_titles"], """
SELECT r_tconst AS tconst, r_titleType AS titleType, r_primaryTitle AS primaryTitle,
       r_startYear AS startYear, r_runtimeMinutes AS runtimeMinutes, r_genres AS genres,
       r_averageRating AS averageRating, r_numVotes AS numVotes,
       CASE WHEN startYear IS NULL THEN 'missing_year'
            WHEN averageRating IS NULL THEN 'missing_rating'
            WHEN genres IS NULL THEN 'missing_genres' END AS reason
FROM typed_titles
WHERE startYear IS NULL OR averageRating IS NULL OR genres IS NULL""")

QUARANTINE_EPISODE_LINKS_SQL = _with(["typed_links"], """
SELECT r_tconst AS tconst, r_parentTconst AS parentTconst, r_seasonNumber AS seasonNumber,
       r_episodeNumber AS episodeNumber,
       CASE WHEN parentTconst IS NULL THEN 'missing_parent'
            WHEN seasonNumber IS NULL THEN 'missing_season'
            WHEN episodeNumber IS NULL THEN 'missing_episode' END AS reason
FROM typed_links
WHERE parentTconst IS NULL OR seasonNumber IS NULL OR episodeNumber IS NULL""")

TITLE_EPISODES_SQL = _with(["clean_titles", "clean_links"], """
SELECT t.*, l.episodeTconst, l.seasonNumber, l.episodeNumber
FROM clean_titles t LEFT JOIN clean_links l ON l.parentTconst = t.tconst""")

TITLE_TYPE_OPTIONS_SQL = _with(["clean_titles"], """
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN title_type IS NULL THEN 0
              WHEN title_type = 'movie' THEN 1 WHEN title_type = 'tvSeries' THEN 2 ELSE 3 END,
              title_type) - 1 AS INTEGER) AS position,
       title_type,
       CASE WHEN title_type IS NULL THEN 'Todos' WHEN title_type = 'movie' THEN 'Películas'
            WHEN title_type = 'tvSeries' THEN 'Series' ELSE title_type END AS label
FROM (SELECT NULL::VARCHAR AS title_type
      UNION ALL SELECT DISTINCT titleType FROM clean_titles WHERE titleType IS NOT NULL)""")

RATING_HISTOGRAM_SQL = _with(["clean_titles"], f"""
, src AS (SELECT averageRating FROM clean_titles),{_hist(None)}""")

RATING_HISTOGRAM_BY_TYPE_SQL = _with(["clean_titles"], f"""
, src AS (SELECT titleType AS title_type, averageRating FROM clean_titles
          WHERE titleType IS NOT NULL),{_hist('title_type')}""")

GENRES_IN_BAND_SQL = _with(["band_pairs"], """
SELECT genre, row_number() OVER (ORDER BY genre) <= 5 AS is_default
FROM (SELECT DISTINCT genre FROM band_pairs)""")

GENRE_SHARE_SQL = _with(["band_pairs", "band_defaults"], """
SELECT genre, count(*) AS n_titles, count(*) / sum(count(*)) OVER () AS share
FROM band_pairs WHERE genre IN (SELECT genre FROM band_defaults) GROUP BY genre""")

GENRE_SHARE_ALL_BANDS_SQL = _with(["clean_titles", "band_pairs", "band_defaults"], f"""
SELECT band, genre, count(*) AS n_titles, count(*) / sum(count(*)) OVER (PARTITION BY band) AS share
FROM (SELECT {_BAND_CASE} AS band, unnest(string_split(genres, ',')) AS genre FROM clean_titles)
WHERE band IS NOT NULL AND genre IN (SELECT genre FROM band_defaults)
GROUP BY band, genre""")

RATING_BAND_COUNTS_SQL = _with(["clean_titles"], f"""
SELECT coalesce({_BAND_CASE}, 'none') AS band, titleType AS title_type, count(*) AS n_titles
FROM clean_titles GROUP BY ALL""")

_CUBE_PART = """
SELECT {level} AS level, title_type, year, band, {genre} AS genre, count(*) AS n_titles, avg(averageRating) AS avg_rating,
       CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes
FROM {source} GROUP BY {more}CUBE (title_type, year, band) HAVING count(*) > 0"""
_CUBE_LEVEL = ("concat_ws('+', CASE WHEN grouping(title_type) = 0 THEN 'title_type' END, "
               "CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(band) = 0 THEN 'band' END{})")
SELECTION_CUBE_SQL = _with(["clean_titles"], f"""
SELECT * FROM (WITH picked AS (
  SELECT titleType AS title_type, startYear AS year, coalesce({_BAND_CASE}, 'none') AS band, averageRating, numVotes,
         list_distinct(string_split(genres, ',')) AS pieces FROM clean_titles),
by_genre AS (SELECT * EXCLUDE pieces, unnest(pieces) AS genre FROM picked)
{_CUBE_PART.format(level=f"coalesce(nullif({_CUBE_LEVEL.format('')}, ''), 'all')", genre="NULL", source="picked", more="")}
UNION ALL {_CUBE_PART.format(level=_CUBE_LEVEL.format(", 'genre'"), genre="genre", source="by_genre", more="genre, ")})""")

_TOP_BEST = """
SELECT {g}tconst, primaryTitle AS title, startYear AS year, genres, averageRating AS rating,
       numVotes AS votes
FROM clean_titles WHERE {where} numVotes >= 5000
QUALIFY row_number() OVER (PARTITION BY {g}tconst ORDER BY averageRating DESC, numVotes DESC,
        primaryTitle DESC NULLS LAST, startYear DESC NULLS LAST, genres DESC NULLS LAST) = 1"""

TOP_TITLES_SQL = _with(["clean_titles"], f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC, votes DESC, tconst) AS INTEGER) AS rank,
       tconst, title, year, genres, rating, votes
FROM ({_TOP_BEST.format(g='', where="titleType = 'movie' AND")})
ORDER BY rank LIMIT 30""")

TOP_TITLES_BY_TYPE_SQL = _with(["clean_titles"], f"""
SELECT * FROM (
  SELECT title_type, CAST(row_number() OVER (PARTITION BY title_type
                 ORDER BY rating DESC, votes DESC, tconst) AS INTEGER) AS rank,
         tconst, title, year, genres, rating, votes
  FROM ({_TOP_BEST.format(g='titleType AS title_type, ', where='titleType IS NOT NULL AND')
         .replace('PARTITION BY titleType AS title_type, ', 'PARTITION BY titleType, ')}))
WHERE rank <= 30""")

TOP_TITLES_PER_YEAR_SQL = _with(["clean_titles"], f"""
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year
                 ORDER BY rating DESC, votes DESC, tconst) AS INTEGER) AS rank,
         tconst, title, rating, votes
  FROM ({_TOP_BEST.format(g='', where="titleType = 'movie' AND")
         .replace('PARTITION BY tconst', 'PARTITION BY startYear, tconst')}))
WHERE rank <= 10""")

GENRE_FREQUENCY_SQL = _with(["pairs"], """
SELECT genre, n_titles, CAST(rank() OVER (ORDER BY n_titles DESC) AS INTEGER) AS rank
FROM (SELECT genre, count(*) AS n_titles FROM pairs GROUP BY genre)""")

GENRES_OF_TYPE_SQL = _with(["pairs"], """
SELECT genre, row_number() OVER (ORDER BY genre) <= 3 AS is_default
FROM (SELECT DISTINCT genre FROM pairs)""")

GENRE_TREND_SQL = _with(["pairs"], """
SELECT CAST(year AS INTEGER) AS year, genre, avg(averageRating) AS avg_rating, count(*) AS n_titles
FROM pairs WHERE genre IN (SELECT DISTINCT genre FROM pairs ORDER BY genre LIMIT 3)
GROUP BY ALL HAVING count(*) >= 10""")

GENRE_TREND_ALL_GENRES_SQL = _with(["pairs"], """
SELECT CAST(year AS INTEGER) AS year, genre, avg(averageRating) AS avg_rating, count(*) AS n_titles
FROM pairs GROUP BY ALL HAVING count(*) >= 10""")

VOTE_WEIGHTED_GENRE_TREND_SQL = _with(["pairs"], """
SELECT CAST(year AS INTEGER) AS year, genre,
       sum(averageRating * numVotes) / sum(numVotes) AS weighted_rating,
       avg(averageRating) AS avg_rating, CAST(sum(numVotes) AS BIGINT) AS total_votes,
       count(*) AS n_titles
FROM pairs
WHERE numVotes > 0
  AND genre IN (SELECT DISTINCT genre FROM pairs ORDER BY genre LIMIT 3)
GROUP BY ALL HAVING count(*) >= 10""")

YEAR_OPTIONS_SQL = _with(["clean_titles"], """
SELECT CAST(range AS INTEGER) AS year
FROM range((SELECT min(startYear) FROM clean_titles), (SELECT max(startYear) FROM clean_titles) + 1)""")

FORMAT_COMPARISON_SQL = _with(["clean_titles"], """
SELECT startYear AS year, CASE titleType WHEN 'movie' THEN 'Películas' ELSE 'Series' END AS format,
       avg(averageRating) AS avg_rating, count(*) AS n_titles
FROM clean_titles WHERE titleType IN ('movie', 'tvSeries')
GROUP BY ALL HAVING count(*) >= 50""")

TYPE_YEAR_COUNTS_SQL = _with(["clean_titles"], """
SELECT startYear AS year, titleType AS title_type, count(*) AS n_rows,
       count(DISTINCT tconst) AS n_titles
FROM clean_titles GROUP BY ALL""")

DECADE_GENRE_STATS_SQL = _with(["pairs"], """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, genre, count(*) AS n_titles,
       avg(averageRating) AS avg_rating, min(averageRating) AS min_rating,
       max(averageRating) AS max_rating
FROM pairs GROUP BY ALL""")

GENRE_PAIR_COUNTS_SQL = _with(["clean_titles"], """
, rows AS (SELECT row_number() OVER () AS rid, averageRating,
                  list_distinct(string_split(genres, ',')) AS g FROM clean_titles),
pieces AS (SELECT rid, averageRating, unnest(g) AS genre FROM rows)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_titles, avg(a.averageRating) AS avg_rating
FROM pieces a JOIN pieces b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY ALL""")

SERIES_WITH_EPISODES_SQL = _with(["swe"], "SELECT * FROM swe")
SERIES_CATALOG_SQL = _with(["catalog"], "SELECT * FROM catalog")

SERIES_SUMMARY_SQL = _with(["summary"], f"""
SELECT series, tconst, rating, votes,
       {_fmt1('rating')} || ' (' || {_thousands('votes')} || ' votes)' AS summary
FROM summary""")

EPISODES_PER_SEASON_SQL = _with(["summary", "clean_titles", "clean_links"], """
SELECT s.series, l.seasonNumber AS season, count(*) AS n_episodes
FROM summary s
JOIN clean_titles t ON t.tconst = s.tconst AND t.runtimeMinutes IS NOT NULL
JOIN clean_links l ON l.parentTconst = s.tconst AND l.episodeTconst IS NOT NULL
GROUP BY ALL""")

SEASON_OPTIONS_SQL = _with(["typed_ratings", "catalog"], """
SELECT DISTINCT series_primaryTitle AS series, seasonNumber AS season FROM typed_ratings
WHERE seasonNumber IS NOT NULL AND series_primaryTitle IN (SELECT series FROM catalog)""")

RATED_EPISODES_SQL = _with(["rated_pos"], f"""
SELECT series, season, episode, position, rating, votes, category,
       'Episode ' || episode || ': ' || {_fmt1('rating')} || ' (' || category || '), '
       || {_thousands('votes')} || ' votes' AS description
FROM rated_pos""")

EPISODE_SEGMENTS_SQL = _with(["segments"], "SELECT * FROM segments")

BEST_EPISODE_PER_SEASON_SQL = _with(["rated"], """
SELECT series, season, episode, rating, votes FROM rated
QUALIFY row_number() OVER (PARTITION BY series, season
                           ORDER BY rating DESC, votes DESC NULLS LAST, episode) = 1""")

SEASON_CATEGORY_COUNTS_SQL = _with(["rated"], """
SELECT series, season, category, count(*) AS n_episodes FROM rated GROUP BY ALL""")

BIGGEST_RATING_SWINGS_SQL = _with(["segments"], """
SELECT CAST(row_number() OVER (ORDER BY abs(to_rating - from_rating) DESC, series, season,
                               to_position) AS INTEGER) AS rank,
       series, season, to_position, from_episode, to_episode, to_rating - from_rating AS delta
FROM segments ORDER BY rank LIMIT 100""")

SEASON_TO_SEASON_CHANGE_SQL = _with(["rated"], """
SELECT series, season, avg_rating, lag(season) OVER w AS prev_season,
       avg_rating - lag(avg_rating) OVER w AS change
FROM (SELECT series, season, avg(rating) AS avg_rating FROM rated GROUP BY ALL)
WINDOW w AS (PARTITION BY series ORDER BY season)""")

SEASON_RATING_SUMMARY_SQL = _with(["typed_ratings"], """
SELECT series_primaryTitle AS series, seasonNumber AS season, count(*) AS n_episodes,
       avg(episode_averageRating) AS avg_rating, min(episode_averageRating) AS min_rating,
       max(episode_averageRating) AS max_rating,
       CAST(coalesce(sum(episode_numVotes), 0) AS BIGINT) AS total_votes
FROM typed_ratings
WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL AND episode_averageRating IS NOT NULL
GROUP BY ALL""")

SERIES_VS_EPISODE_RATING_SQL = _with(["catalog", "summary", "rated"], """
SELECT c.series, s.rating AS series_rating, e.episode_mean,
       coalesce(e.n_episodes, 0) AS n_episodes, e.episode_mean - s.rating AS gap
FROM catalog c LEFT JOIN summary s USING (series)
LEFT JOIN (SELECT series, avg(rating) AS episode_mean, count(*) AS n_episodes
           FROM rated GROUP BY series) e USING (series)""")

EPISODE_COUNT_RECONCILIATION_SQL = _with(["summary", "clean_links", "typed_ratings"], """
SELECT coalesce(a.series, b.series) AS series, coalesce(a.season, b.season) AS season,
       coalesce(a.n_linked, 0) AS n_linked, coalesce(b.n_rated, 0) AS n_rated
FROM (SELECT s.series, l.seasonNumber AS season, count(*) AS n_linked
      FROM summary s JOIN clean_links l ON l.parentTconst = s.tconst AND l.episodeTconst IS NOT NULL
      GROUP BY ALL) a
FULL JOIN (SELECT series_primaryTitle AS series, seasonNumber AS season, count(*) AS n_rated
           FROM typed_ratings
           WHERE series_primaryTitle IN (SELECT series FROM summary)
             AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
             AND episode_averageRating IS NOT NULL
           GROUP BY ALL) b
  ON a.series = b.series AND a.season = b.season""")

EPISODE_NUMBERING_GAPS_SQL = _with(["clean_links"], """
SELECT parentTconst, season, CAST(prev + 1 AS INTEGER) AS first_missing,
       CAST(episode - 1 AS INTEGER) AS last_missing, CAST(episode - prev - 1 AS BIGINT) AS n_missing
FROM (SELECT parentTconst, season, episode,
             coalesce(lag(episode) OVER (PARTITION BY parentTconst, season ORDER BY episode), 0) AS prev
      FROM (SELECT DISTINCT parentTconst, seasonNumber AS season, episodeNumber AS episode
            FROM clean_links WHERE episodeNumber >= 1))
WHERE episode - prev > 1""")

DUPLICATE_EPISODE_RATINGS_SQL = _with(["typed_ratings"], """
SELECT series_primaryTitle AS series, seasonNumber AS season, episodeNumber AS episode,
       count(*) AS n_rows, count(DISTINCT episode_averageRating) AS n_ratings,
       count(DISTINCT (episode_averageRating, episode_numVotes)) = 1 AS identical
FROM typed_ratings WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2""")

SERIES_STRUCTURE_SQL = _with(["clean_titles", "clean_links"], """
SELECT parentTconst AS tconst, count(*) AS n_links, count(DISTINCT episodeTconst) AS n_episodes,
       count(DISTINCT seasonNumber) AS n_seasons, min(seasonNumber) AS first_season,
       max(seasonNumber) AS last_season, max(episodeNumber) AS max_episode
FROM clean_links
WHERE parentTconst IN (SELECT tconst FROM clean_titles WHERE titleType IN ('tvSeries', 'tvMiniSeries'))
GROUP BY parentTconst""")

SHARED_SERIES_NAMES_SQL = _with(["clean_titles"], """
SELECT n.series, n.n_series, coalesce(r.n, 0) AS n_rating_rows
FROM (SELECT primaryTitle AS series, count(DISTINCT tconst) AS n_series FROM clean_titles
      WHERE titleType = 'tvSeries' AND primaryTitle IS NOT NULL GROUP BY ALL
      HAVING count(DISTINCT tconst) >= 2) n
LEFT JOIN (SELECT series_primaryTitle AS series, count(*) AS n FROM episode_ratings GROUP BY ALL) r
USING (series)""")

UNMATCHED_RATING_SERIES_SQL = _with(["clean_titles"], """
, s AS (SELECT DISTINCT primaryTitle AS series FROM clean_titles
        WHERE titleType = 'tvSeries' AND primaryTitle IS NOT NULL)
SELECT r.series, r.n_rows,
       lower(trim(r.series)) IN (SELECT lower(trim(series)) FROM s) AS near_match
FROM (SELECT series_primaryTitle AS series, count(*) AS n_rows FROM episode_ratings GROUP BY ALL) r
WHERE r.series NOT IN (SELECT series FROM s)""")

ORPHAN_EPISODE_LINKS_SQL = _with(["clean_links"], """
SELECT l.parentTconst,
       CASE WHEN t.is_series IS NULL THEN 'unknown' ELSE 'not_series' END AS kind, l.n_links
FROM (SELECT parentTconst, count(*) AS n_links FROM clean_links GROUP BY ALL) l
LEFT JOIN (SELECT tconst, bool_or(coalesce(titleType IN ('tvSeries', 'tvMiniSeries'), false))
                  AS is_series
           FROM titles GROUP BY tconst) t ON t.tconst = l.parentTconst
WHERE t.is_series IS NULL OR NOT t.is_series""")

DUPLICATE_TITLES_SQL = """
SELECT tconst, count(*) AS n_rows,
       count(DISTINCT (titleType, primaryTitle, startYear, runtimeMinutes, genres, averageRating,
                       numVotes)) AS n_versions
FROM titles GROUP BY tconst HAVING count(*) >= 2"""

DEDUPE_TITLES_SQL = _with(["dedup_titles"], "SELECT * FROM dedup_titles")

GENRE_TOKEN_PROFILE_SQL = """
SELECT token, n_rows, lower(trim(token)) AS canonical,
       count(*) OVER (PARTITION BY lower(trim(token))) AS n_variants
FROM (SELECT token, count(*) AS n_rows
      FROM (SELECT unnest(string_split(genres, ',')) AS token FROM titles WHERE genres IS NOT NULL)
      GROUP BY token)"""

_MISSING_OR_BN = f"{_TOKENS}, '\\N'"

TITLE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} IN ({_MISSING_OR_BN})) AS n_missing,
       {f"count(*) FILTER (WHERE {c} NOT IN ({_MISSING_OR_BN}) AND NOT regexp_full_match(trim({c}), '{_DEC}'))"
        if c in ("startYear", "runtimeMinutes", "averageRating", "numVotes") else "0::BIGINT"}
       AS n_unparsable FROM titles"""
    for c in ("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres",
              "averageRating", "numVotes"))

LINK_QUALITY_REPORT_SQL = f"""
SELECT 'repeated_row' AS check, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM episode_links)) AS BIGINT) AS n_rows FROM episode_links
UNION ALL SELECT 'missing_episode_id', count(*) FILTER (WHERE tconst = '\\N') FROM episode_links
UNION ALL SELECT 'missing_parent', count(*) FILTER (WHERE parentTconst = '\\N') FROM episode_links
UNION ALL SELECT 'missing_season', count(*) FILTER (WHERE {_nn('seasonNumber')} IS NULL
          OR NOT regexp_full_match(trim(seasonNumber), '{_DEC}')) FROM episode_links
UNION ALL SELECT 'missing_episode', count(*) FILTER (WHERE {_nn('episodeNumber')} IS NULL
          OR NOT regexp_full_match(trim(episodeNumber), '{_DEC}')) FROM episode_links
UNION ALL SELECT 'unknown_parent', count(*) FILTER (WHERE parentTconst <> '\\N'
          AND parentTconst NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL))
          FROM episode_links"""

EPISODE_RATINGS_QUALITY_SQL = _with(["typed_ratings", "clean_titles"], """
SELECT 'repeated_row' AS check, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM episode_ratings)) AS BIGINT) AS n_rows FROM episode_ratings
UNION ALL SELECT 'missing_season', count(*) FILTER (WHERE seasonNumber IS NULL) FROM typed_ratings
UNION ALL SELECT 'missing_episode', count(*) FILTER (WHERE episodeNumber IS NULL) FROM typed_ratings
UNION ALL SELECT 'missing_rating', count(*) FILTER (WHERE episode_averageRating IS NULL) FROM typed_ratings
UNION ALL SELECT 'missing_votes', count(*) FILTER (WHERE episode_numVotes IS NULL) FROM typed_ratings
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE episode_averageRating < 1
          OR episode_averageRating > 10) FROM typed_ratings
UNION ALL SELECT 'unknown_series', count(*) FILTER (WHERE series_primaryTitle NOT IN
          (SELECT primaryTitle FROM clean_titles WHERE titleType = 'tvSeries'
           AND primaryTitle IS NOT NULL)) FROM typed_ratings""")

DEDUPE_RATING_UPDATES_SQL = _with(["reports"], "SELECT * FROM reports")
LATEST_TITLE_RATINGS_SQL = _with(["latest"], "SELECT * FROM latest")

RATING_AS_OF_SQL = _with(["reports"], """
SELECT tconst,
       arg_max(averageRating, (observed_at, arrived_at, update_id))
         FILTER (WHERE averageRating IS NOT NULL) AS rating,
       arg_max(numVotes, (observed_at, arrived_at, update_id))
         FILTER (WHERE numVotes IS NOT NULL) AS votes,
       max(observed_at) AS as_of_observed_at
FROM reports WHERE arrived_at <= TIMESTAMP '2026-04-01 00:00:00' GROUP BY tconst""")

DAILY_VOTE_STATS_SQL = _with(["reports"], """
SELECT tconst, CAST(observed_at AS DATE) AS day, count(*) AS n_reports,
       arg_min(numVotes, (observed_at, arrived_at, update_id)) FILTER (WHERE numVotes IS NOT NULL) AS first_votes,
       arg_max(numVotes, (observed_at, arrived_at, update_id)) FILTER (WHERE numVotes IS NOT NULL) AS last_votes,
       min(averageRating) AS min_rating, max(averageRating) AS max_rating
FROM reports GROUP BY ALL""")

TOP_VOTE_GAINERS_SQL = _with(["reports"], """
SELECT CAST(row_number() OVER (ORDER BY gain DESC, tconst) AS INTEGER) AS rank, tconst,
       first_votes, last_votes, gain
FROM (SELECT tconst, arg_min(numVotes, (observed_at, arrived_at, update_id)) AS first_votes,
             arg_max(numVotes, (observed_at, arrived_at, update_id)) AS last_votes,
             arg_max(numVotes, (observed_at, arrived_at, update_id))
               - arg_min(numVotes, (observed_at, arrived_at, update_id)) AS gain
      FROM reports WHERE numVotes IS NOT NULL GROUP BY tconst)
ORDER BY rank LIMIT 50""")

LATE_UPDATE_REPORT_SQL = _with(["reports"], """
SELECT CAST(observed_at AS DATE) AS day, count(*) AS n_reports,
       count(*) FILTER (WHERE d > 3600) AS n_late, max(d) AS max_delay_seconds
FROM (SELECT observed_at, CAST(floor((epoch_us(arrived_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS d
      FROM reports)
GROUP BY ALL""")

RATING_CHANGE_EVENTS_SQL = _with(["reports"], """
SELECT tconst, from_update_id, update_id AS to_update_id, observed_at, from_rating,
       averageRating AS to_rating
FROM (SELECT tconst, update_id, observed_at, averageRating,
             lag(update_id) OVER w AS from_update_id, lag(averageRating) OVER w AS from_rating
      FROM reports WHERE averageRating IS NOT NULL
      WINDOW w AS (PARTITION BY tconst ORDER BY observed_at, arrived_at, update_id))
WHERE from_rating IS NOT NULL AND abs(round(averageRating * 10) - round(from_rating * 10)) >= 5""")

UPSERT_TITLE_RATINGS_SQL = _with(["dedup_titles", "latest"], """
SELECT d.tconst, d.titleType, d.primaryTitle, d.startYear, d.runtimeMinutes, d.genres,
       coalesce(l.rating, d.averageRating) AS averageRating, coalesce(l.votes, d.numVotes) AS numVotes,
       l.last_observed_at AS updated_at
FROM dedup_titles d LEFT JOIN latest l USING (tconst)""")


GENRE_SHARE_BY_TYPE_SQL = _with(["clean_titles", "band_pairs", "band_defaults"], """
SELECT title_type, genre, count(*) AS n_titles,
       count(*) / sum(count(*)) OVER (PARTITION BY title_type) AS share
FROM (SELECT titleType AS title_type, unnest(string_split(genres, ',')) AS genre
      FROM clean_titles
      WHERE titleType IS NOT NULL AND averageRating >= 7.1 AND averageRating <= 8.0)
WHERE genre IN (SELECT genre FROM band_defaults)
GROUP BY title_type, genre""")

SEASON_PREMIERE_FINALE_SQL = _with(["rated_pos"], """
SELECT series, season, count(*) AS n_episodes,
       arg_min(episode, p) AS premiere_episode, arg_min(rating, p) AS premiere_rating,
       arg_max(episode, p) AS finale_episode, arg_max(rating, p) AS finale_rating,
       arg_max(rating, p) - arg_min(rating, p) AS change
FROM (SELECT series, season, episode, rating, position AS p FROM rated_pos)
GROUP BY series, season""")

SERIES_RATING_TREND_SQL = _with(["rated"], """
SELECT series, count(*) AS n_episodes, avg(rating) AS mean_rating, regr_slope(rating, pos) AS slope,
       arg_min(rating, pos) AS first_rating, arg_max(rating, pos) AS last_rating
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY series
                     ORDER BY season, episode, rating, votes NULLS LAST) - 1 AS DOUBLE) AS pos
      FROM rated)
GROUP BY series""")

RUNTIME_TREND_SQL = _with(["clean_titles"], """
SELECT startYear AS year, titleType AS title_type, avg(runtimeMinutes) AS avg_runtime,
       min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime, count(*) AS n_titles
FROM clean_titles WHERE runtimeMinutes IS NOT NULL
GROUP BY startYear, titleType HAVING count(*) >= 10""")

HOURLY_UPDATE_COUNTS_SQL = _with(["reports"], """
SELECT date_trunc('hour', observed_at) AS window_start, count(*) AS n_reports,
       count(DISTINCT tconst) AS n_titles
FROM reports
WHERE arrived_at < date_trunc('hour', observed_at) + INTERVAL 2 HOUR
GROUP BY 1""")

def _counts(tables: list[tuple[str, str]]) -> str:
    """Row counts of several queries, one (output, n_rows) row each."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, (SELECT count(*) FROM ({sql})) AS n_rows"
        for name, sql in tables)


PUBLISH_RATINGS_PAGE_SQL = _counts([("rating_histogram", RATING_HISTOGRAM_SQL),
                                    ("genre_share", GENRE_SHARE_SQL),
                                    ("top_titles", TOP_TITLES_SQL)])
PUBLISH_TRENDS_PAGE_SQL = _counts([("genre_trend", GENRE_TREND_SQL),
                                   ("format_comparison", FORMAT_COMPARISON_SQL),
                                   ("year_options", YEAR_OPTIONS_SQL)])
PUBLISH_EPISODES_PAGE_SQL = _counts([("series_catalog", SERIES_CATALOG_SQL),
                                     ("series_summary", SERIES_SUMMARY_SQL),
                                     ("episodes_per_season", EPISODES_PER_SEASON_SQL),
                                     ("rated_episodes", RATED_EPISODES_SQL),
                                     ("episode_segments", EPISODE_SEGMENTS_SQL)])

TOP_TITLES_CHART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_rating, title) - 1 AS INTEGER) AS position, title, total_rating, n_titles
FROM (SELECT title, CAST(sum(CAST(rating AS DECIMAL(18, 6))) AS DOUBLE) AS total_rating, count(*) AS n_titles
      FROM ({TOP_TITLES_SQL}) WHERE title IS NOT NULL GROUP BY title)"""

GENRE_POPULARITY_TREND_SQL = _with(["pairs"], """
, votes AS (SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, genre, CAST(sum(numVotes) AS BIGINT) AS total_votes
            FROM pairs WHERE numVotes IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, total_votes / nullif(sum(total_votes) OVER (PARTITION BY decade), 0) AS vote_share FROM votes)
SELECT s.*, p.vote_share AS previous_share
FROM shares s LEFT JOIN shares p ON p.genre = s.genre AND p.decade = s.decade - 10""")

TITLE_RATING_HISTORY_SQL = _with(["reports"], """
, states AS (
  SELECT tconst, observed_at, last_value(averageRating IGNORE NULLS) OVER w AS rating,
         last_value(numVotes IGNORE NULLS) OVER w AS votes
  FROM reports
  WINDOW w AS (PARTITION BY tconst ORDER BY observed_at, arrived_at, update_id ROWS UNBOUNDED PRECEDING)
  QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY arrived_at DESC, update_id DESC) = 1),
runs AS (
  SELECT * FROM states
  WINDOW t AS (PARTITION BY tconst ORDER BY observed_at)
  QUALIFY row_number() OVER t = 1 OR rating IS DISTINCT FROM lag(rating) OVER t OR votes IS DISTINCT FROM lag(votes) OVER t)
SELECT tconst, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at) AS valid_to,
       rating, votes FROM runs""")

LINK_EPISODE_RATINGS_SQL = _with(["clean_titles", "clean_links", "typed_ratings"], """
, found AS (
  SELECT lower(trim(primaryTitle, ' ')) AS name, seasonNumber, episodeNumber, count(DISTINCT (tconst, episodeTconst)) AS n,
         min(tconst) AS series, min(episodeTconst) AS episode
  FROM clean_titles JOIN clean_links ON parentTconst = tconst WHERE episodeTconst IS NOT NULL GROUP BY ALL)
SELECT r.*, CASE WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
       coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN series END AS series_tconst,
       CASE WHEN n = 1 THEN episode END AS episode_tconst
FROM typed_ratings r LEFT JOIN found f ON f.name = lower(trim(series_primaryTitle, ' '))
 AND f.seasonNumber = r.seasonNumber AND f.episodeNumber = r.episodeNumber""")

SIMILAR_TITLES_SQL = _with(["dedup_titles"], """
, t AS (SELECT tconst, titleType, averageRating, numVotes, list_distinct(string_split(genres, ',')) AS g FROM dedup_titles),
pairs AS (SELECT a.tconst, b.tconst AS similar_tconst, b.averageRating, b.numVotes,
                 len(list_intersect(a.g, b.g)) AS common, common / (len(a.g) + len(b.g) - common) AS similarity
          FROM t a JOIN t b ON a.titleType = b.titleType AND a.tconst <> b.tconst AND b.numVotes >= 5000
           AND list_has_any(a.g, b.g))
SELECT tconst, CAST(row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, averageRating DESC, numVotes DESC,
                                       similar_tconst) AS INTEGER) AS rank, similar_tconst, similarity
FROM pairs QUALIFY rank <= 10""")

EPISODE_RATING_FORECAST_BACKTEST_SQL = _with(["typed_ratings"], """
, episodes AS (
  SELECT series_primaryTitle AS series, seasonNumber AS season, episodeNumber AS episode, avg(episode_averageRating) AS rating
  FROM typed_ratings WHERE season IS NOT NULL AND episode IS NOT NULL AND episode_averageRating IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY season DESC, episode DESC) - 1 AS age FROM episodes)
SELECT series, any_value(season) FILTER (WHERE age = 0) AS season, any_value(episode) FILTER (WHERE age = 0) AS episode,
       count(*) - 1 AS n_earlier, any_value(rating) FILTER (WHERE age = 1) AS previous_rating,
       any_value(rating) FILTER (WHERE age = 0) AS actual_rating,
       sum(rating * pow(0.5, age / 5)) FILTER (WHERE age > 0) / sum(pow(0.5, age / 5)) FILTER (WHERE age > 0) AS predicted_rating,
       abs(predicted_rating - actual_rating) AS abs_error
FROM numbered GROUP BY series HAVING count(*) > 1""")

DAILY_TOP_TITLES_SQL = _with(["dedup_titles", "reports"], """
, days AS (SELECT CAST(unnest(generate_series(min(CAST(observed_at AS DATE)), max(CAST(observed_at AS DATE)),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM reports),
movies AS (SELECT * FROM dedup_titles WHERE titleType = 'movie'),
daily AS (
  SELECT tconst, CAST(observed_at AS DATE) AS day,
         arg_max(averageRating, (observed_at, arrived_at, update_id)) FILTER (WHERE averageRating IS NOT NULL) AS r,
         arg_max(numVotes, (observed_at, arrived_at, update_id)) FILTER (WHERE numVotes IS NOT NULL) AS v
  FROM reports GROUP BY ALL),
known AS (
  SELECT day, m.tconst, primaryTitle AS title, coalesce(last_value(r IGNORE NULLS) OVER w, averageRating) AS rating,
         coalesce(last_value(v IGNORE NULLS) OVER w, numVotes) AS votes
  FROM movies m CROSS JOIN days LEFT JOIN daily USING (tconst, day)
  WINDOW w AS (PARTITION BY m.tconst ORDER BY day ROWS UNBOUNDED PRECEDING)),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rating DESC, votes DESC, tconst) AS INTEGER) AS rank
  FROM known WHERE votes >= 5000 QUALIFY rank <= 30)
SELECT c.day, c.rank, c.tconst, c.title, c.rating, c.votes, p.rank AS previous_rank,
       CAST(row_number() OVER (PARTITION BY c.tconst ORDER BY c.day) AS INTEGER) AS days_in_chart
FROM chart c LEFT JOIN chart p ON p.tconst = c.tconst AND p.day = c.day - 1""")

RATING_OUTLIERS_SQL = _with(["reports"], """
, counted AS (SELECT *, CAST(averageRating AS DECIMAL(9, 4)) AS r FROM reports
              WHERE averageRating IS NOT NULL AND arrived_at <= observed_at + INTERVAL 240 HOUR)
SELECT a.update_id, a.tconst, a.observed_at, a.averageRating AS rating, CAST(median(b.r) AS DOUBLE) AS usual_rating,
       count(*) AS n_recent
FROM counted a JOIN counted b ON b.tconst = a.tconst AND b.observed_at < a.observed_at
 AND b.observed_at >= a.observed_at - INTERVAL 720 HOUR
GROUP BY a.update_id, a.tconst, a.observed_at, a.averageRating, a.r
HAVING count(*) >= 3 AND abs(a.r - median(b.r)) >= 0.3""")

REFERENCE_SQL = {
    "rating_outliers_stream": RATING_OUTLIERS_SQL,
    "daily_top_titles": DAILY_TOP_TITLES_SQL,
    "top_titles_chart": TOP_TITLES_CHART_SQL,
    "genre_popularity_trend": GENRE_POPULARITY_TREND_SQL,
    "title_rating_history": TITLE_RATING_HISTORY_SQL,
    "link_episode_ratings": LINK_EPISODE_RATINGS_SQL,
    "similar_titles": SIMILAR_TITLES_SQL,
    "episode_rating_forecast_backtest": EPISODE_RATING_FORECAST_BACKTEST_SQL,
    "publish_ratings_page": PUBLISH_RATINGS_PAGE_SQL,
    "publish_trends_page": PUBLISH_TRENDS_PAGE_SQL,
    "publish_episodes_page": PUBLISH_EPISODES_PAGE_SQL,
    "ingest_episode_ratings_stream": LOAD_EPISODE_RATINGS_SQL,
    "stream_latest_ratings": LATEST_TITLE_RATINGS_SQL,
    "hourly_update_counts_stream": HOURLY_UPDATE_COUNTS_SQL,
    "runtime_trend": RUNTIME_TREND_SQL,
    "series_rating_trend": SERIES_RATING_TREND_SQL,
    "genre_share_by_type": GENRE_SHARE_BY_TYPE_SQL,
    "season_premiere_finale": SEASON_PREMIERE_FINALE_SQL,
    "load_titles": LOAD_TITLES_SQL,
    "load_episode_links": LOAD_EPISODE_LINKS_SQL,
    "load_episode_ratings": LOAD_EPISODE_RATINGS_SQL,
    "quarantine_titles": QUARANTINE_TITLES_SQL,
    "quarantine_episode_links": QUARANTINE_EPISODE_LINKS_SQL,
    "title_episodes": TITLE_EPISODES_SQL,
    "title_type_options": TITLE_TYPE_OPTIONS_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "rating_histogram_by_type": RATING_HISTOGRAM_BY_TYPE_SQL,
    "genres_in_band": GENRES_IN_BAND_SQL,
    "genre_share": GENRE_SHARE_SQL,
    "genre_share_all_bands": GENRE_SHARE_ALL_BANDS_SQL,
    "rating_band_counts": RATING_BAND_COUNTS_SQL,
    "selection_cube": SELECTION_CUBE_SQL,
    "top_titles": TOP_TITLES_SQL,
    "top_titles_by_type": TOP_TITLES_BY_TYPE_SQL,
    "top_titles_per_year": TOP_TITLES_PER_YEAR_SQL,
    "genre_frequency": GENRE_FREQUENCY_SQL,
    "genres_of_type": GENRES_OF_TYPE_SQL,
    "genre_trend": GENRE_TREND_SQL,
    "genre_trend_all_genres": GENRE_TREND_ALL_GENRES_SQL,
    "vote_weighted_genre_trend": VOTE_WEIGHTED_GENRE_TREND_SQL,
    "year_options": YEAR_OPTIONS_SQL,
    "format_comparison": FORMAT_COMPARISON_SQL,
    "type_year_counts": TYPE_YEAR_COUNTS_SQL,
    "decade_genre_stats": DECADE_GENRE_STATS_SQL,
    "genre_pair_counts": GENRE_PAIR_COUNTS_SQL,
    "series_with_episodes": SERIES_WITH_EPISODES_SQL,
    "series_catalog": SERIES_CATALOG_SQL,
    "series_summary": SERIES_SUMMARY_SQL,
    "episodes_per_season": EPISODES_PER_SEASON_SQL,
    "season_options": SEASON_OPTIONS_SQL,
    "rated_episodes": RATED_EPISODES_SQL,
    "episode_segments": EPISODE_SEGMENTS_SQL,
    "best_episode_per_season": BEST_EPISODE_PER_SEASON_SQL,
    "season_category_counts": SEASON_CATEGORY_COUNTS_SQL,
    "biggest_rating_swings": BIGGEST_RATING_SWINGS_SQL,
    "season_to_season_change": SEASON_TO_SEASON_CHANGE_SQL,
    "season_rating_summary": SEASON_RATING_SUMMARY_SQL,
    "series_vs_episode_rating": SERIES_VS_EPISODE_RATING_SQL,
    "episode_count_reconciliation": EPISODE_COUNT_RECONCILIATION_SQL,
    "episode_numbering_gaps": EPISODE_NUMBERING_GAPS_SQL,
    "duplicate_episode_ratings": DUPLICATE_EPISODE_RATINGS_SQL,
    "series_structure": SERIES_STRUCTURE_SQL,
    "shared_series_names": SHARED_SERIES_NAMES_SQL,
    "unmatched_rating_series": UNMATCHED_RATING_SERIES_SQL,
    "orphan_episode_links": ORPHAN_EPISODE_LINKS_SQL,
    "duplicate_titles": DUPLICATE_TITLES_SQL,
    "dedupe_titles": DEDUPE_TITLES_SQL,
    "genre_token_profile": GENRE_TOKEN_PROFILE_SQL,
    "title_column_profile": TITLE_COLUMN_PROFILE_SQL,
    "link_quality_report": LINK_QUALITY_REPORT_SQL,
    "episode_ratings_quality": EPISODE_RATINGS_QUALITY_SQL,
    "dedupe_rating_updates": DEDUPE_RATING_UPDATES_SQL,
    "latest_title_ratings": LATEST_TITLE_RATINGS_SQL,
    "rating_as_of": RATING_AS_OF_SQL,
    "daily_vote_stats": DAILY_VOTE_STATS_SQL,
    "top_vote_gainers": TOP_VOTE_GAINERS_SQL,
    "late_update_report": LATE_UPDATE_REPORT_SQL,
    "rating_change_events": RATING_CHANGE_EVENTS_SQL,
    "upsert_title_ratings": UPSERT_TITLE_RATINGS_SQL,
}

__all__ = ["REFERENCE_SQL"]
