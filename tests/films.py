"""Synthetic film catalogs and ratings for tests, with brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np

METADATA = [
    (
        10,
        "1",
        "One",
        "The red fox",
        None,
        "[{'id': 1, 'name': 'Drama'}]",
        "1902-09-01",
        10.0,
        7.9,
    ),
    (
        11,
        "2",
        "Two",
        "Red and fox",
        None,
        "[{'id': 2, 'name': \"Kid's\"}]",
        "1995-1-5",
        20.0,
        6.5,
    ),
    (12, " 3", "Twin", "red", "wine", "[]", "unknown", 30.9, 5.1),
    (17, "4", "Repeat", "Never read", None, None, "2001", float("nan"), float("inf")),
    (13, "004", "Twin", None, "red fox", None, None, 100.0, 8.8),
    (
        14,
        "5.0",
        "Five",
        "Red café.",
        "A fox",
        "{'name': 'X'}",
        "2010-03-11",
        None,
        None,
    ),
    (15, "1997-08-20", None, None, None, None, "22", None, None),
    (16, None),
]
LINKS = [
    *((100 + film_id, str(film_id)) for film_id in range(1, 6)),
    (106, None),
    (107, "99"),
    (108, "1.0"),
]
STOP_WORDS = ["the", "and"]


def make_edge_case_descriptions(count: int = 60) -> dict[int, str]:
    """Generate descriptions keyed by id, in catalog order.

    A third of them are duplicates, and one word occurs in almost all of them.
    """
    rng = random.Random(0)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(["story", *rng.choices(words, k=6)]) for _ in range(count)]
    texts[1::3] = ["Plot not on file. Story"] * len(texts[1::3])
    texts[3:13:3] = "", "The and the", "unique words only", texts[0].upper()
    texts[15] = texts[0] + " sequel " + texts[2]
    return dict(zip(rng.sample(range(-(2**40), 2**40), count), texts))


def term_counts(text: str) -> Counter:
    words = [
        word for word in re.findall(r"\w\w+", text.lower()) if word not in STOP_WORDS
    ]
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def reference_cosine_scores(text: str, catalog: dict[int, str]) -> dict[int, float]:
    """Return the TF-IDF cosine similarity between ``text`` and each description.

    Results are sorted by descending score, with ties in catalog order.
    """
    doc_freq = Counter(
        term for description in catalog.values() for term in term_counts(description)
    )

    def tfidf_vector(description: str) -> dict[str, float]:
        weights = {
            term: count * (math.log((1 + len(catalog)) / (1 + doc_freq[term])) + 1)
            for term, count in term_counts(description).items()
            if term in doc_freq
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = tfidf_vector(text)
    scores = {
        film_id: math.fsum(
            weight * query_vector.get(term, 0)
            for term, weight in tfidf_vector(description).items()
        )
        for film_id, description in catalog.items()
    }
    return dict(sorted(scores.items(), key=lambda entry: -round(entry[1], 9)))


def make_synthetic_ratings(num_users: int = 120, num_items: int = 50) -> list[tuple]:
    """Generate ratings across 2024 from three latent factors, with ids wider than 32 bits."""
    rng = np.random.default_rng(0)
    affinities = rng.normal(size=(num_users, 3)) @ rng.normal(size=(3, num_items))
    ratings = np.clip(np.round(2 * (3 + 0.6 * affinities)) / 2, 0.5, 5)
    months = rng.integers(1, 13, ratings.shape)
    months[-10:] = rng.integers(10, 13, (10, num_items))
    return [
        (
            2**40 * user - 7,
            2**33 + item,
            ratings[user, item].item(),
            datetime(2024, month, 5),
        )
        for (user, item), month in np.ndenumerate(months)
        if rng.random() < 0.5 or 0 in (user, item)
    ]
