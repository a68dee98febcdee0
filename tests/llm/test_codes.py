"""Vector codes against a plain implementation that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import codes


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    books, found = [], []
    for part in np.split(x, parts, 1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            nearest = ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
            for i in range(len(book) if not last else 0):
                if (nearest == i).any():
                    book[i] = part[nearest == i].sum(0) // (nearest == i).sum()
        books.append(book)
        found.append(nearest)
    error = sum(((part - book[f]) ** 2).sum(1) for part, book, f in zip(np.split(x, parts, 1), books, found))
    return np.stack(books), np.stack(found, 1), error


@pytest.mark.parametrize("entries", [1, 5, 16, 40])
def test_assignment_equals_all_pairs(entries):
    rng = np.random.default_rng(entries)
    centres = rng.integers(-5000, 5000, (30, 3))
    points = centres[rng.integers(0, 30, 700)] + rng.integers(-9, 10, (700, 3))
    points[:50] = points[0]
    book = points[rng.integers(0, 700, entries)]
    nearest, sums, counts = codes.assign(points, book)
    want = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
    assert (nearest == want).all() and (counts == np.bincount(want, minlength=entries)).all()
    assert all((sums[i] == points[want == i].sum(0)).all() for i in range(entries))


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)).round(2)
    x[100:130] = x[3]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0], 1), (904, [], 1)]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    books = codes.train_codebooks(table, parts=4, entries=20, rounds=3)
    got = {r.vec_id: r for r in codes.encode_vectors(table, books, keep=("label",)).collect()}
    scaled = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    want_books, want_codes, want_error = plain_codes(scaled, 4, 20, 3)
    assert (books.entries == want_books).all() and set(got) == set(range(300))
    for i in range(300):
        assert bytes.fromhex(got[i].code) == bytes(want_codes[i].tolist()) and got[i].error == want_error[i]
        assert ((np.round(books.decode(got[i].code) * 1024) - scaled[i]) ** 2).sum() == want_error[i]


def test_codes_of_few_or_uneven_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0], "x"), (1, [0.5, 0.5, 0.5], "y"), (1, [0.5, 0.5, 0.5], "y")],
                                  "vec_id long, embedding array<float>, code string")
    books = codes.train_codebooks(table, parts=2)
    assert books.entries.shape == (2, 3, 2)
    assert [(r.vec_id, r.code, r.error) for r in codes.encode_vectors(table, books).orderBy("vec_id").collect()] == [
        (1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    empty = codes.train_codebooks(table.limit(0))
    assert codes.encode_vectors(table, empty).count() == 0
