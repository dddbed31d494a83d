"""Model evaluation metrics and baselines, computed outside Spark."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tests.support import fetch_sql_rows

CUTOFF = "TIMESTAMP '2025-03-31'"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the fraction of (positive, negative) pairs in which the positive scores higher; ties count as half."""
    positives = int(labels.sum())
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def rmse_relative_to_mean_baseline(data_dir: str, predictions: pd.DataFrame) -> float:
    """Return the ratio of the model's RMSE to that of a baseline that always predicts the pre-cutoff mean."""
    [(mean,)] = fetch_sql_rows(
        data_dir,
        f"""SELECT avg(duration_sec) FROM logs WHERE user_id IS NOT NULL AND song_id IS NOT NULL
            AND duration_sec BETWEEN 0 AND 3600 AND played_at < {CUTOFF}""",
    )
    actual = predictions.duration_sec
    return float(
        np.sqrt(
            ((actual - predictions.predicted_sec) ** 2).sum()
            / ((actual - mean) ** 2).sum()
        )
    )


def seasonal_naive_error(data_dir: str, forecast: pd.DataFrame) -> float:
    counts = fetch_sql_rows(
        data_dir, "SELECT genre, played_at::DATE + 7, count(*) FROM plays GROUP BY ALL"
    )
    previous_week = {(genre, date): plays for genre, date, plays in counts}
    return sum(
        abs(row.actual_plays - previous_week.get((row.genre, row.play_date), 0))
        for row in forecast.itertuples()
    )


def nearest_neighbor_agreement(embeddings: pd.DataFrame) -> float:
    """Return the fraction of labeled songs that share a genre with their nearest neighbor by cosine similarity."""
    labeled = embeddings.dropna(subset="genre")
    vectors = np.stack(labeled.embedding.to_numpy())
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    genres = labeled.genre.to_numpy()
    return float((genres == genres[similarities.argmax(axis=1)]).mean())


def split_past_and_new_songs(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's cataloged songs into those first played before the cutoff and those first played since."""
    first_plays = fetch_sql_rows(
        data_dir,
        f"""SELECT user_id, song_id, min(played_at) < {CUTOFF} FROM plays
            WHERE user_id IS NOT NULL AND played_at IS NOT NULL GROUP BY user_id, song_id""",
    )
    past_songs = defaultdict(set)
    new_songs = defaultdict(set)
    for user_id, song_id, is_past in first_plays:
        (past_songs if is_past else new_songs)[user_id].add(song_id)
    return dict(past_songs), {
        user_id: songs for user_id, songs in new_songs.items() if user_id in past_songs
    }


def recommend_by_popularity(past_songs: dict[str, set], top_k: int) -> dict[str, set]:
    listener_counts = Counter(
        song_id for songs in past_songs.values() for song_id in songs
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    return {
        user_id: set(
            [
                song_id
                for song_id in ranked_songs[: len(songs) + top_k]
                if song_id not in songs
            ][:top_k]
        )
        for user_id, songs in past_songs.items()
    }


def hit_rate(recommendations: dict[str, set], new_songs: dict[str, set]) -> float:
    return sum(
        bool(recommendations[user_id] & songs) for user_id, songs in new_songs.items()
    ) / len(new_songs)


def load_genre_shares(data_dir: str) -> pd.DataFrame:
    """Return the share of plays per genre, with one row for each user with at least 20 plays."""
    rows = fetch_sql_rows(
        data_dir, "SELECT user_id, genre, count(*) FROM plays GROUP BY ALL"
    )
    plays = pd.DataFrame(rows, columns=["user_id", "genre", "plays"]).dropna()
    counts = plays.pivot(index="user_id", columns="genre", values="plays")
    counts = counts[counts.sum(axis=1) >= 20].fillna(0)
    return counts.div(counts.sum(axis=1), axis=0)
