"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

Each job module keeps a reference query beside its code that states the same
result in plain SQL over the stored tables, registered as views under their
own names. The tests run both and compare. These fragments hold the rules
every reference query repeats: which history rows are valid and how a
submitted text line is parsed.
"""

# Valid history rows: no NULLs, ids at least 1, rating on the half-star scale.
VALID_RATINGS = """
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       rating, "timestamp"
FROM rating_history
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND "timestamp" IS NOT NULL AND userId >= 1 AND movieId >= 1
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

# Unicode white space (the same characters as the Spark-side class) as an
# RE2 character class.
WHITE_SPACE_RE2 = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                   r"\x{202F}\x{205F}\x{3000}]")


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')"


# Submission lines with parsed fields and the first failed check.
PARSED_SUBMISSIONS = f"""
SELECT file_name, line_no, userId, movieId, rating, "timestamp", landed_at,
       CASE WHEN userId IS NULL OR userId < 1 THEN 'bad_user'
            WHEN movieId IS NULL OR movieId < 1 THEN 'bad_movie'
            WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                 THEN 'bad_rating'
            WHEN "timestamp" IS NULL THEN 'bad_time' END AS reason
FROM (
  SELECT file_name, line_no, landed_at,
         CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS userId,
         CASE WHEN regexp_full_match(m, '-?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS movieId,
         CASE WHEN regexp_full_match(r, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(r AS DOUBLE)
              END AS rating,
         CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS "timestamp"
  FROM (SELECT file_name, line_no, landed_at,
               {_trim('userId')} AS u, {_trim('movieId')} AS m,
               {_trim('rating')} AS r, {_trim('"timestamp"')} AS t
        FROM rating_submissions) raw
) parsed
"""

ACCEPTED_SUBMISSIONS = f"SELECT * FROM ({PARSED_SUBMISSIONS}) p WHERE reason IS NULL"

# Current ratings: latest valid row per pair, ties to the higher rating.
CURRENT_RATINGS = f"""
SELECT userId, movieId, rating, "timestamp", n_ratings FROM (
  SELECT userId, movieId, rating, "timestamp",
         count(*) OVER (PARTITION BY userId, movieId) AS n_ratings,
         row_number() OVER (PARTITION BY userId, movieId
                            ORDER BY "timestamp" DESC, rating DESC) AS rn
  FROM ({VALID_RATINGS}) v) t
WHERE rn = 1
"""

# Valid rows with the reproducible 80/20 split.
SPLIT_RATINGS = f"""
SELECT userId, movieId, rating, "timestamp",
       md5(concat_ws(':', userId, movieId, 42)) < 'cccccccc' AS is_train
FROM ({VALID_RATINGS}) v
"""

# Baseline lists: each user's 10 best distinct rated titles by title mean.
TITLE_MEAN_TOP10 = f"""
SELECT userId, movieId, score, pos FROM (
  SELECT p.userId, p.movieId, s.score,
         row_number() OVER (PARTITION BY p.userId ORDER BY s.score DESC, p.movieId) AS pos
  FROM (SELECT DISTINCT userId, movieId FROM ({VALID_RATINGS}) v) p
  JOIN (SELECT movieId, avg(rating) AS score FROM ({VALID_RATINGS}) v GROUP BY movieId) s
    ON p.movieId = s.movieId) r
WHERE pos <= 10
"""
