"""Shuffle tests for building person documents."""

from cinefold.plans.documents.people import build_person_documents
from cinefold.sources.tables import read_catalog
from tests.plans import collect_shuffles
from tests.tables import credits, film, person, write_tables


def test_aggregated_film_lists_are_not_shuffled(sieving, quiet_dir):
    shuffles = collect_shuffles(
        build_person_documents(read_catalog(sieving, quiet_dir))
    )
    assert shuffles
    assert not [shuffle for shuffle in shuffles if "film_ids" in shuffle.columns]


def test_handles_null_keys_duplicate_rows_and_missing_films(sieving, tmp_path):
    credit_rows = credits(
        (2, 1, "actor"), (1, 1, "actor"), (1, 1, "actor"), (1, 1, None), (9, 2, "actor")
    )
    data_dir = write_tables(
        tmp_path,
        film_work=[{"id": film(n)} for n in (1, 2, 2)],
        person=[
            {"id": person_id}
            for person_id in (person(1), person(2), person(2), person(3), None)
        ],
        person_film_work=[
            *credit_rows,
            {"id": "nobody's", "film_work_id": film(1), "role": "actor"},
        ],
    )
    documents_df = build_person_documents(read_catalog(sieving, data_dir)).orderBy(
        "id", "role"
    )
    assert [(row.id, row.role, row.film_ids) for row in documents_df.collect()] == [
        (None, None, []),
        (person(1), None, [film(1)]),
        (person(1), "actor", [film(1), film(2)]),
        (person(2), "actor", []),
        (person(2), "actor", []),
        (person(3), None, []),
    ]
