"""Brute-force reference implementations of the operators, used to verify the Spark results."""

import hashlib
import json
import math
from collections import Counter, defaultdict
from itertools import permutations
from urllib.parse import unquote

import regex


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def replay_favorites(
    initial: list[tuple], changes: list[dict], catalog: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Apply changes sequentially and return the final favorites and `(seq, outcome, imdb_id, favorites_after)` rows."""
    store = defaultdict(dict)
    for content_type, email, imdb_id, title in initial:
        store[content_type, email][imdb_id] = title
    outcomes = []
    for seq, change in sorted({change["seq"]: change for change in changes}.items()):
        content_type, op = change["content_type"], change["op"]
        has_required_fields = change["email"] and change["title"]
        if (
            op not in ("add", "delete")
            or content_type not in ("movies", "series")
            or not has_required_fields
        ):
            outcomes.append((seq, "invalid", None, None))
            continue
        favorites, title = store[content_type, change["email"]], unquote(
            change["title"]
        )
        if op == "add":
            target_id = change["imdb_id"] or min(
                (i for ct, i, t in catalog if (ct, t) == (content_type, title)),
                default=None,
            )
        else:
            target_id = min(
                (i for i, t in favorites.items() if t == title), default=None
            )
        if target_id is None:
            outcome = "not_found"
        elif op == "add":
            outcome = "replaced" if target_id in favorites else "added"
            favorites[target_id] = title
        else:
            outcome = "removed"
            del favorites[target_id]
        outcomes.append((seq, outcome, target_id, len(favorites)))
    return [
        (*owner, imdb_id, title)
        for owner, favorites in store.items()
        for imdb_id, title in favorites.items()
    ], outcomes


def rank_top_n(scores: dict, n: int) -> list[tuple]:
    """Return `(rank, key, score)` for the top `n` scores, compared at nine decimals. Ties go to the smaller key."""
    ranked = sorted(scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))[
        :n
    ]
    return [(rank, key, score) for rank, (key, score) in enumerate(ranked, start=1)]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


class ReferenceRecommender:
    """In-memory item-based recommender built from one content type's interactions and genres."""

    def __init__(self, interactions: list[tuple], genres: dict[str, list[str]]):
        self.users = defaultdict(set)
        self.items = defaultdict(set)
        self.genres = defaultdict(
            set, {item: set(names) for item, names in genres.items()}
        )
        for user, item in interactions:
            self.users[item].add(user)
            self.items[user].add(item)
        self.by_popularity = sorted(
            self.users, key=lambda item: (-len(self.users[item]), item)
        )

    def cosine(self, a: str, b: str) -> float:
        return len(self.users[a] & self.users[b]) / math.sqrt(
            max(len(self.users[a]) * len(self.users[b]), 1)
        )

    def genre_overlap(self, a: str, b: str) -> float:
        return jaccard(self.genres[a], self.genres[b])

    def score(self, a: str, b: str) -> float:
        return 0.8 * self.cosine(a, b) + 0.2 * self.genre_overlap(a, b)

    def neighbors(self, n: int) -> dict[str, list[tuple]]:
        cooccurring_items = defaultdict(set)
        for history in self.items.values():
            for a, b in permutations(history, 2):
                cooccurring_items[a].add(b)
        return {
            a: rank_top_n({b: self.score(a, b) for b in others}, n)
            for a, others in cooccurring_items.items()
        }

    def popular_unseen(self, user: str, n: int) -> list[str]:
        return [item for item in self.by_popularity if item not in self.items[user]][:n]


def terms(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def build_term_vector(text: str) -> dict[int, float]:
    counts = Counter(
        int(hashlib.md5(term.encode()).hexdigest()[:8], 16) % 1536
        for term in terms(text)
    )
    norm = math.hypot(*counts.values())
    return {bucket: count / norm for bucket, count in counts.items()}


def build_adjacency(mentions: list[tuple]) -> dict[str, set[str]]:
    """Build an adjacency map from `(node, person)` pairs, linking nodes that share a person."""
    nodes_by_person = defaultdict(set)
    adjacency = defaultdict(set)
    for node, person in mentions:
        nodes_by_person[person].add(node)
    for node, person in mentions:
        adjacency[node] |= nodes_by_person[person]
    return adjacency


def compute_hop_distances(start: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops
