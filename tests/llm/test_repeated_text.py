import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from climetric.llm import repeated_text, shared
from climetric.llm.suffix_merge import common_prefix, front_coded, merged

LENGTH = 150


def test_merged_runs_come_in_order_with_exact_shared_prefixes():
    random.seed(1)
    for case in range(100):
        letters = b"ab" if case % 2 else b"abcdefgh"
        runs = [
            sorted(bytes(random.choices(letters, k=random.randint(0, 40))) for _ in range(random.randint(0, 20)))
            for _ in range(random.randint(0, 9))
        ]
        out = list(merged([front_coded(run) for run in runs]))
        strings = [string for string, _, _ in out]
        assert strings == sorted(sum(runs, []))
        assert all(out[i][1] == common_prefix(strings[i - 1], strings[i]) for i in range(1, len(out)))


def expected(text: str | None, uses: Counter) -> tuple:
    data = (text or "").encode()
    hit = bytearray(len(data))
    for i in range(len(data) - LENGTH + 1):
        if uses[data[i : i + LENGTH]] > 1:
            hit[i : i + LENGTH] = b"\1" * LENGTH
    kept = bytes(b for b, h in zip(data, hit, strict=True) if not h)
    spans = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
    return len(data), sum(hit), spans, hashlib.sha256(kept).hexdigest()


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, repeats inside a text and odd rows."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeéü", k=random.randint(1, 9))) for _ in range(400)]

    def words(n: int) -> str:
        return " ".join(random.choices(vocabulary, k=n))

    passages = [words(n) for n in (20, 30, 45, 60, 120)]
    texts = [" ".join([words(random.randint(0, 40)), random.choice(passages), words(random.randint(0, 40))]) for _ in range(60)]
    base = words(200).split(" ")
    for _ in range(30):
        copy = list(base)
        copy[random.randrange(len(copy))] = "changed" + random.choice("abc")
        texts.append(" ".join(copy))
    loop = words(50)
    return [*texts, texts[0], texts[0], f"{loop} x {loop}", "be " * 300, "be " * 200 + "end", "", None, "short", words(3000)]


@pytest.mark.parametrize("limits", [{}, {"MAX_GRAM_ANCHORS": 5}, {"MAX_BROADCAST_BYTES": 0}, {"FREQUENT_ROWS": 3, "MAX_GRAM_ANCHORS": 5}])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shared if name == "FREQUENT_ROWS" else repeated_text, name, value)
    texts = made_up_texts()
    uses: Counter = Counter()
    for text in texts:
        data = (text or "").encode()
        uses.update(data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    rows = repeated_text.repeated_passages(docs, length=LENGTH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected(texts[row.doc_id], uses)


def repeated_windows(texts: list[str]) -> set[tuple[int, int]]:
    """Window starts that one merge of all texts finds repeated."""
    grams = [np.unique(repeated_text.anchors(text.encode(), LENGTH)[0]) for text in texts]
    batch = pd.DataFrame({"text": texts, "number": range(len(texts)), "grams": grams})
    runs = pd.concat(list(repeated_text.runs_of(1, LENGTH)(iter([batch]))))
    starts = pd.concat(list(repeated_text.merge_buckets(LENGTH)(iter([runs]))))
    again = starts.duplicated(["digest_a", "digest_b"], keep=False) | ~starts["open"].astype(bool)
    return {(row.number, start) for row in starts[again].itertuples() for start in range(row.low, row.high + 1)}


def test_a_gram_that_floods_the_memory_gives_the_same_windows(monkeypatch):
    texts = list(dict.fromkeys(text for text in made_up_texts() if text))
    whole = repeated_windows(texts)
    monkeypatch.setattr(repeated_text, "MAX_WAITING", 3)
    assert whole and repeated_windows(texts) == whole


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.repeated_passages(docs).count() == 0


def test_long_runs_of_one_character_count_with_all_their_anchors(spark, monkeypatch):
    def merge(length):
        raise AssertionError("a frequent gram went to one task")

    monkeypatch.setattr(repeated_text, "MAX_GRAM_ANCHORS", 1000)
    monkeypatch.setattr(repeated_text, "merge_buckets", merge)
    texts = [(1, "-" * 1400), (2, "-" * 1500), (3, "-" * 400), (4, "-" * 399)]
    found = repeated_text.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert dict(found.select("doc_id", "n_removed").collect()) == {1: 1400, 2: 1500, 3: 400, 4: 0}
