"""Brute-force reference implementations of the jobs that are hard to express in SQL."""

import json
import re
from collections import Counter, defaultdict
from itertools import combinations

from cinefold.specs import load_spec
from tests.compare import query_rows


def _load_credit_graph(
    data_dir: str,
) -> tuple[list[str], dict[str, set], dict[str, set]]:
    """Return all person IDs and the person-to-films and film-to-people adjacency maps."""
    films_by_person = defaultdict(set)
    people_by_film = defaultdict(set)
    for credit in query_rows(data_dir, load_spec("memberships")):
        films_by_person[credit["person_id"]].add(credit["film_id"])
        people_by_film[credit["film_id"]].add(credit["person_id"])
    person_ids = [row["id"] for row in query_rows(data_dir, "SELECT id FROM person")]
    return person_ids, dict(films_by_person), dict(people_by_film)


def merge_cliques(nodes, cliques) -> dict:
    """Map each node to the set of nodes in its connected component, merging overlapping cliques."""
    components = {node: {node} for node in nodes}
    for first, *others in cliques:
        for other in others:
            smaller, larger = sorted((components[first], components[other]), key=len)
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    return components


def is_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def collaboration_components(data_dir: str) -> list[dict]:
    person_ids, _, people_by_film = _load_credit_graph(data_dir)
    components = merge_cliques(person_ids, people_by_film.values())
    film_counts = Counter(
        min(components[min(people)]) for people in people_by_film.values()
    )
    return [
        {
            "person_id": person_id,
            "component_id": min(component),
            "people": len(component),
            "films": film_counts[min(component)],
        }
        for person_id, component in components.items()
    ]


def collaboration_distance(data_dir: str) -> list[dict]:
    person_ids, _, people_by_film = _load_credit_graph(data_dir)
    top_rated_films = query_rows(
        data_dir,
        "FROM film_work WHERE rating BETWEEN 0 AND 100 QUALIFY rating = max(rating) OVER ()",
    )
    nearest = {
        person_id: (0, person_id)
        for film in top_rated_films
        for person_id in people_by_film.get(film["id"], ())
    }
    previous = None
    while nearest != previous:
        previous = dict(nearest)
        for people in people_by_film.values():
            if reached := [
                nearest[person_id] for person_id in people if person_id in nearest
            ]:
                candidate = (min(reached)[0] + 1, min(reached)[1])
                nearest.update(
                    {
                        person_id: min(candidate, nearest.get(person_id, candidate))
                        for person_id in people
                    }
                )
    return [
        dict(
            zip(
                ("person_id", "distance", "nearest_id"),
                (person_id, *nearest.get(person_id, (None, None))),
            )
        )
        for person_id in person_ids
    ]


def person_influence(data_dir: str) -> list[dict]:
    _, films_by_person, people_by_film = _load_credit_graph(data_dir)
    scores = {person_id: 1 / len(films_by_person) for person_id in films_by_person}
    for _ in range(20):
        contributions = {
            film_id: sum(
                scores[person_id] / len(films_by_person[person_id])
                for person_id in people
            )
            / len(people)
            for film_id, people in people_by_film.items()
        }
        scores = {
            person_id: 0.15 / len(films_by_person)
            + 0.85 * sum(contributions[film_id] for film_id in films)
            for person_id, films in films_by_person.items()
        }
    return [
        {
            "person_id": person_id,
            "films": len(films_by_person[person_id]),
            "score": scores[person_id],
        }
        for person_id in scores
    ]


def collaboration_communities(data_dir: str) -> list[dict]:
    def most_common_label(labels) -> str:
        return min(
            Counter(labels).items(),
            key=lambda label_count: (-label_count[1], label_count[0]),
        )[0]

    person_ids, films_by_person, people_by_film = _load_credit_graph(data_dir)
    person_labels = {person_id: person_id for person_id in person_ids}
    for _ in range(5):
        film_labels = {
            film_id: most_common_label(map(person_labels.get, people))
            for film_id, people in people_by_film.items()
        }
        person_labels |= {
            person_id: most_common_label(map(film_labels.get, films))
            for person_id, films in films_by_person.items()
        }
    community_sizes = Counter(person_labels.values())
    return [
        {
            "person_id": person_id,
            "community_id": label,
            "people": community_sizes[label],
        }
        for person_id, label in person_labels.items()
    ]


def merge_duplicate_people(data_dir: str) -> list[dict]:
    _, _, people_by_film = _load_credit_graph(data_dir)
    people = {row["id"]: row for row in query_rows(data_dir, "FROM person")}
    normalized_names = {
        person_id: re.sub(r"[ \t\r\n]+", " ", (row["full_name"] or "").lower()).strip(
            " "
        )
        for person_id, row in people.items()
    }
    matches = [
        (a, b)
        for cast in people_by_film.values()
        for a, b in combinations(
            [person_id for person_id in cast if len(normalized_names[person_id]) >= 6],
            2,
        )
        if is_within_one_edit(normalized_names[a], normalized_names[b])
    ]
    rows = []
    for person_id, group in merge_cliques(people, matches).items():
        oldest_id = min(
            group, key=lambda p: (people[p]["created"] is None, people[p]["created"], p)
        )
        survivor = {
            "survivor_id": oldest_id,
            "survivor_name": people[oldest_id]["full_name"],
        }
        rows.append({"id": person_id, **survivor, "group_size": len(group)})
    return rows


def _to_typed_json(value):
    """Tag JSON scalars so that booleans do not compare equal to numbers (true vs. 1)."""
    if isinstance(value, dict):
        return {key: _to_typed_json(member) for key, member in value.items()}
    if isinstance(value, list):
        return [_to_typed_json(element) for element in value]
    return (isinstance(value, bool), value)


def index_drift_audit(data_dir: str) -> list[dict]:
    stored, expected = (
        {
            row["doc_id"]: row["body"]
            for row in query_rows(data_dir, load_spec(spec_name))
            if row["index_name"] == "movies"
        }
        for spec_name in ("index_upsert", "bulk_export")
    )

    def classify_drift(film_id: str) -> tuple[str, list[str]]:
        if film_id not in stored or film_id not in expected:
            return "left_over" if film_id in stored else "missing", []
        try:
            stored_doc = json.loads(stored[film_id] or "")
        except ValueError:
            stored_doc = None
        if not isinstance(stored_doc, dict):
            return "unreadable", []
        expected_doc = json.loads(expected[film_id])
        drifted_fields = sorted(
            key
            for key in expected_doc
            if _to_typed_json(stored_doc.get(key)) != _to_typed_json(expected_doc[key])
        )
        return "outdated" if drifted_fields else "current", drifted_fields

    return [
        dict(zip(("id", "state", "fields"), (film_id, *classify_drift(film_id))))
        for film_id in stored | expected
    ]


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        collaboration_components,
        collaboration_distance,
        collaboration_communities,
        index_drift_audit,
        merge_duplicate_people,
        person_influence,
    )
}
