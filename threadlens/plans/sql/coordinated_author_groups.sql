WITH RECURSIVE posts AS (
    SELECT DISTINCT message, date, author FROM current_comments WHERE author <> ''
), links AS (
    SELECT DISTINCT a.author, b.author AS other
    FROM posts AS a JOIN posts AS b USING (message, date)
    WHERE a.author <> b.author
), reached AS (
    SELECT author, other FROM links
    UNION
    SELECT reached.author, links.other FROM reached JOIN links ON links.author = reached.other
)
SELECT author, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY author
