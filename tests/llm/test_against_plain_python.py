"""Corpus operators against plain definitions of their results, on made-up texts."""

import random
import re
import struct
import time
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climetric.llm import decontamination, pii, quality_rules, simhash, token_store
from tests.plan_shape import broadcasts_expanded_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: odd white space, accents, repeated phrases and lines, near copies, hardly any text."""
    random.seed(11)
    vocabulary = "Lake river STONE wind <b> été Ärger #tag 12 1.5 日本語 snow fall a,b rain".split(" ")
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "Two words", 5: "\x0b\x1c\x85word\x1f"}
    for i in range(6, 60):
        words = random.choices(vocabulary, k=random.randint(1, 150))
        if i % 3 == 0:
            words = words[:9] * 4 + words
        found[i] = "".join(w + random.choice("      \n\t") for w in words)
    for i in range(60, 90):
        words = found[i - 40].split(" ")
        words[len(words) // 2] = "changed"
        found[i] = " ".join(words) if i % 2 else found[i - 40]
    found[90] = " ".join(random.choices(vocabulary, k=30_000))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "ab"[i % 2]) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def plain_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for window in windows:
        counts[window] = counts.get(window, 0) + 1
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_metrics(docs, texts):
    judged = quality_rules.judge_documents(docs).select("doc_id", "base_failed", "kept", *quality_rules.METRICS).collect()
    assert {row[0]: tuple(row[3:]) for row in judged} == {i: plain_metrics(text) for i, text in texts.items()}
    for row in judged:
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])


def test_lines_repeated_by_a_host_are_removed_but_copies_are_kept(spark):
    random.seed(5)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def prose(words: int) -> str:
        return " ".join("".join(random.choices(letters, k=7)) for _ in range(words))

    notice = "All rights to this made up page are reserved 2020"
    rows = [(i, f"{prose(40)}\n{notice.replace('2020', str(2000 + i))}", "host") for i in range(30)]
    rows += [(100, "\n".join([notice] * 3 + [prose(22)]), "host")]
    copied = f"{prose(30)}\n{prose(30)}"
    rows += [(200 + i, copied, "host") for i in range(50)]
    rows += [(300, f"{prose(40)}\n{notice}", "elsewhere")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row["doc_id"]: row["text"] for row in quality_rules.apply_quality_rules(table, min_left=0.5).collect()}
    assert all("rights" not in kept[i] and len(kept[i].split()) == 40 for i in range(30))
    assert all(kept[200 + i] == copied for i in range(50))
    assert notice in kept[300]
    depleted = quality_rules.apply_quality_rules(table, min_left=0.9)
    assert {row["doc_id"] for row in depleted.select("doc_id").collect()} == {200 + i for i in range(50)} | {300}


def test_template_pages_lose_their_template_and_near_copies_stay(spark):
    random.seed(6)

    def prose(words: int) -> str:
        return " ".join("".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(words))

    template = [prose(12) for _ in range(10)]
    pages = {i: "\n".join([*template[:5], prose(80), *template[5:]]) for i in range(200)}
    article = [prose(15) for _ in range(12)]
    near = {1000 + i: "\n".join(line if k != i % 12 else line[:-3] + "xyz" for k, line in enumerate(article)) for i in range(200)}
    rows = [(i, text, "host") for i, text in (pages | near).items()]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {row["doc_id"]: row["text"] for row in found.collect()}
    assert {i: kept.get(i) for i in pages} == {i: text.split("\n")[5] for i, text in pages.items()}
    assert {i: kept.get(i) for i in near} == near


def plain_simhash(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
            changed |= low < lowest[i]
            lowest[i] = min(low, lowest[i])
    return lowest


def test_fingerprints_and_their_groups(docs, texts):
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_simhash(text) for i, text in texts.items()}
    assert {row["doc_id"]: row["fingerprint"] % (1 << 64) for row in found} == prints
    assert {row["doc_id"]: row["component_id"] for row in found} == components(prints, 2)


def test_fingerprint_links_equal_all_pairs(spark):
    random.seed(2)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(40):
        base = random.getrandbits(64)
        for bits in range(5):
            changed = base
            for bit in random.sample(range(64), bits):
                changed ^= 1 << bit
            prints.add(changed - (1 << 64) if changed >> 63 else changed)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for limit in (1, 2, 3):
        links = {tuple(row) for row in simhash.fingerprint_links(table, limit).collect()}
        assert links == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= limit}


def plain_hits(text: str | None, items: dict[str, str | None]) -> tuple:
    words = BENCHMARK_WORD.findall(ascii_lower(text or ""))
    hit, found = set(), set()
    for item, item_text in items.items():
        own = BENCHMARK_WORD.findall(ascii_lower(item_text or ""))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [decontamination.MAX_PART_BYTES, 300])
def test_benchmark_windows(spark, monkeypatch, docs, texts, part_bytes):
    monkeypatch.setattr(decontamination, "MAX_PART_BYTES", part_bytes)
    items = {"b": texts[20], "a": texts[33], "short": "WIND, rain", "none": None, "signs": "<>", "absent": "never seen in any of the texts", "c": texts[20]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.benchmark_hits(docs, benchmark).select("doc_id", "hits.n_words", "hits.n_hit", "hits.items").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {i: plain_hits(text, items) for i, text in texts.items()}


def test_token_store_round_trip(spark, docs, texts, scratch):
    path = token_store.tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(docs, scratch, path)
    tokenizer, start, wanted = Tokenizer.from_file(path), 0, {}
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {row[0]: tuple(row[1:]) for row in token_store.read_documents(spark, scratch).collect()} == wanted


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_identifiers(text: str) -> list[tuple]:
    def spans(pattern, passes=lambda value: True):
        return [m.span() for m in re.finditer(pattern, text) if passes(m[0])]

    def digits(value):
        return re.sub("[^0-9]", "", value)

    found = {
        "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(digits(v))),
        "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    return sorted((start, rank, end, kind) for rank, (kind, at) in enumerate(found.items()) for start, end in at)


def test_identifiers(spark):
    # All of these addresses and numbers are made up for the test.
    parts = [
        "a.b+c@example.org", "x@y", "@", "q@a.b.", "c@d.e@f.g", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.9.255", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "41111111111111111", "+1 (555) 010-9999", "+49.30.0000000.", "+1 2", "++12345678901", "日本\U0001f600", "word", "12", "-", " ",
    ]
    random.seed(4)
    texts = dict(enumerate([None, "", *("".join(p + random.choice(["", " ", "\n", "  "]) for p in random.choices(parts, k=12)) for _ in range(400))]))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = table.select("doc_id", pii.identifiers(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    got = {row["doc_id"]: sorted((s["start"], s["rank"], s["end"], s["kind"]) for s in row["spans"]) for row in found}
    assert got == {i: plain_identifiers(text or "") for i, text in texts.items()}


@pytest.mark.parametrize("others", [24, 900])
def test_terms_that_reveal_an_address_are_generalised(spark, others):
    # The person and the address are made up for the test.
    rows = [(i, f"Message {chr(97 + i) * 5} from Quillfeather at quill@example.org") for i in range(12)]
    rows += [(100 + i, f"Message {i} from nobody at all") for i in range(others)]
    rows += [(2000, "Later Quillfeather left"), (2001, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {row["doc_id"]: row["text"] for row in pii.remove_personal_data(table).collect()}
    assert clean[0] == "Message aaaaa from [TERM] at [EMAIL]"
    assert clean[100] == "Message 0 from nobody at all"
    assert clean[2000] == "Later [TERM] left" and clean[2001] is None


def test_signatures_and_contact_lines_reveal_but_copies_do_not(spark):
    # All people, places and addresses are made up for the test.
    random.seed(12)

    def prose(words: int) -> str:
        return " ".join("".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(words))

    rows = [(i, f"{prose(30)}\n\nQuillfeather\nquill@example.org") for i in range(12)]
    rows += [(100 + i, f"{prose(30)}\nOffice Brambleworth, +1 555 010 9999\n{prose(30)}") for i in range(300)]
    copied = [prose(12) for _ in range(10)] + ["Only Thistledown writes to copy@example.org"]
    rows += [(1000 + i, "\n".join(line if k != i % 10 else prose(3) for k, line in enumerate(copied))) for i in range(60)]
    rows += [(2000 + i, f"{prose(20)} office") for i in range(900)]
    clean = {row["doc_id"]: row["text"] for row in pii.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(clean[i].endswith("\n\n[TERM]\n[EMAIL]") for i in range(12))
    assert all("\nOffice [TERM], [PHONE]\n" in clean[100 + i] for i in range(300))
    assert all("Only Thistledown writes to [EMAIL]" in clean[1000 + i] for i in range(60))


def test_a_text_of_very_many_addresses(spark):
    # Made-up addresses.
    values = [f"name{i}@example.org" for i in range(100_000)]
    table = spark.createDataFrame([(1, ", ".join(values)), (2, "\n".join(values))], "doc_id long, text string")
    start = time.monotonic()
    found = table.select("doc_id", F.size(pii.identifiers(F.col("text"))).alias("n"), pii.identifiers(F.col("text"))[99_999].alias("last")).collect()
    assert time.monotonic() - start < 60
    assert [row["n"] for row in found] == [100_000] * 2 and found[0]["last"]["end"] == len(", ".join(values))
    assert pii.find_personal_data(table).count() == 2


def test_fingerprint_links_send_no_list_to_every_task(spark, scratch):
    """The lists hold each fingerprint 28 times, which Spark's size estimate leaves out."""
    spark.range(200).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{scratch}/prints")
    assert not broadcasts_expanded_rows(simhash.fingerprint_links(spark.read.parquet(f"{scratch}/prints"), 2))
