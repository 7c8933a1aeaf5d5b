-- Every distinct comment text and video title with its cleaned form, words and keyword counts.
SELECT *,
       regexp_extract_all(coalesce(clean_text, ''), '[a-z]+') AS words,
       (SELECT count(*) FROM stance_keywords
        WHERE side = 'Pro-Palestine' AND contains(clean_text, keyword))::INT AS palestine_hits,
       (SELECT count(*) FROM stance_keywords
        WHERE side = 'Pro-Israel' AND contains(clean_text, keyword))::INT AS israel_hits
FROM (
    SELECT text, regexp_replace(lower(text), '[^a-z\s\x0b]', '', 'g') AS clean_text
    FROM (SELECT text FROM video_comments UNION SELECT title FROM videos UNION SELECT text FROM comment_items)
)
