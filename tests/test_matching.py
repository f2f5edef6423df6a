"""Records of one business under several ids, on made-up addresses."""

from __future__ import annotations

from amicus.operators.matching import matching_records


def test_spellings_of_one_address_are_one_business(spark):
    rows = [
        ("b1", "12 Main Street, Palo Alto, CA 94301", "Cafes"),
        ("b2", "94301 CA ALTO, PALO STREET, MAIN 12", "Cafes"),  # turned around
        ("a9", "12 main stret, palo alto, ca 94301", "Cafes"),  # a letter less
        ("b4", "12 Main Streat, Palo Alto, CA 94301", "Cafes"),  # a letter mistaken
        ("c1", "12 MainStreet, Palo Alto, CA 94301", "Cafes"),  # a space less
        ("b5", "12 Main Street, Palo Alto, CA 94301", "Bars"),
        ("b6", "21 Main Street, Palo Alto, CA 94301", "Cafes"),
        ("b7", "12 Oak Street, Palo Alto, CA 94301", "Cafes"),
        ("n1", None, None), ("n2", None, None), ("n3", "", ""), ("n4", "7 A", ""), ("n5", "7 B", ""),
        ("é1", "3 Rue de l'Église, Montréal", "Épicerie"), ("é2", "3 RUE DE L'ÉGLISE, MONTRÉAL", "Épicerie"),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], "record_id string, address string, categories string, node int")
    found = matching_records(table)
    assert found.columns == ["record_id", "same_as"]
    same = {"b1": "a9", "b2": "a9", "b4": "a9", "c1": "a9", "n2": "n1", "n3": "n1", "é2": "é1"}
    assert sorted(map(tuple, found.collect())) == sorted((r[0], same.get(r[0], r[0])) for r in rows)
    assert matching_records(table.limit(0)).isEmpty()
