SELECT (SELECT count(*) FROM videos) AS n_videos, (SELECT count(*) FROM video_comments) AS n_comments
