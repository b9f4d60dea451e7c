"""Vector codes against a plain definition in Python integers, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from climetric.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(vectors: list[list[float]], parts: int = 4, rounds: int = 4):
    """Codes, errors and codebooks of vectors in ascending id order."""
    whole = [[math.floor(1024 * x) for x in vector] for vector in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[row[p] for row in cut[:256]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for row in cut:
                members.setdefault(nearest(row[p], book)[1], []).append(row[p])
            for i, rows in members.items():
                book[i] = [sum(column) // len(rows) for column in zip(*rows, strict=True)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return ["".join(f"{i:02x}" for _, i in row) for row in found], [sum(d for d, _ in row) for row in found], digest


def test_codes_equal_the_plain_definition(spark):
    random.seed(6)
    centres = [[random.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    vectors = [[c + random.gauss(0, 0.1) for c in random.choice(centres)] for _ in range(330)]
    vectors[7] = vectors[8] = vectors[300]
    vectors[9] = [40_000.5] * 8
    odd = [None, [], [1.0], [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 7 + [None]]
    rows = [(2 * i, v, i % 3 if i % 3 else None, "x") for i, v in enumerate(vectors)] + [(2 * i + 1, v, 1, "x") for i, v in enumerate(odd)]
    random.shuffle(rows)
    found, books = vector_codes.encoded(spark.createDataFrame(rows, SCHEMA).repartition(5))
    codes, errors, digest = plain_codes(vectors)
    rows = vector_codes.with_label_errors(found).collect()
    assert {row["vec_id"]: (row["code"], row["error"]) for row in rows} == {2 * i: pair for i, pair in enumerate(zip(codes, errors, strict=True))}
    assert books.digest() == digest
    for row in rows:
        assert row["label_error"] == sum(e for i, e in enumerate(errors) if (i % 3 or None) == row["label"])


@pytest.mark.parametrize("largest", [100, 1 << 27])
def test_dot_products_are_exact(largest):
    random.seed(1)
    a, b = (np.array([[random.randint(-largest, largest) for _ in range(16)] for _ in range(30)] + [[sign * largest] * 16]) for sign in (1, -1))
    exact = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in b.tolist()] for p in a.tolist()]
    assert vector_codes.dot_products(a, b).tolist() == exact


def test_huge_components_and_repeated_ids_give_codes(spark):
    rows = [(1, [1e300, -1e300, 0.0, 1.0], 1, ""), (1, [1e300, -1e300, 0.0, 1.0], 1, ""), (None, [0.0] * 4, None, "")]
    found, _ = vector_codes.encoded(spark.createDataFrame(rows, SCHEMA))
    assert sorted(row["error"] for row in vector_codes.with_label_errors(found).collect()) == [0, 0, 0]


def test_a_table_without_usable_vectors_gives_no_rows(spark):
    found, books = vector_codes.encoded(spark.createDataFrame([(1, None, 1, ""), (2, [None], 1, "")], SCHEMA))
    assert books is None and vector_codes.with_label_errors(found).count() == 0
