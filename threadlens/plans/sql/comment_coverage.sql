SELECT video_id, video_id IN (SELECT video_id FROM search_hits) AS was_found,
       v.video_id IS NOT NULL AS has_details, comment_count AS reported_comments,
       coalesce(n, 0) AS collected_comments,
       CASE WHEN comment_count > 0 THEN collected_comments / comment_count END AS coverage
FROM (SELECT video_id FROM search_hits UNION SELECT video_id FROM videos UNION SELECT video_id FROM video_comments)
LEFT JOIN current_videos AS v USING (video_id)
LEFT JOIN (SELECT video_id, count(DISTINCT comment_id) AS n FROM video_comments GROUP BY video_id) USING (video_id)
