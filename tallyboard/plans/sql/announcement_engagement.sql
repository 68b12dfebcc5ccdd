SELECT a.board_id, a.announcement_id, COUNT(DISTINCT a.announcement_id) AS announcements, COUNT(r.reaction_id) AS reactions,
    COUNT(*) FILTER (r.reaction = 'thumbs_up') AS thumbs_up, COUNT(*) FILTER (r.reaction = 'heart') AS heart,
    COUNT(*) FILTER (r.reaction = 'tada') AS tada, COUNT(*) FILTER (r.reaction = 'eyes') AS eyes,
    COUNT(r.reaction_id) FILTER (r.reaction IS NULL OR r.reaction NOT IN ('thumbs_up', 'heart', 'tada', 'eyes')) AS other_reactions,
    COUNT(DISTINCT r.user_id) AS reactors
FROM stg_announcements AS a
LEFT JOIN stg_announcement_reactions AS r ON r.announcement_id = a.announcement_id
GROUP BY GROUPING SETS ((a.board_id, a.announcement_id), (a.board_id))
