SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY transition_count DESC, next_song_id)::INT AS rank,
       next_song_id, transition_count,
       transition_count / sum(transition_count) OVER (PARTITION BY song_id) AS probability
FROM transitions
QUALIFY rank <= 5
