"""Personal data: direct identifiers by pattern, and terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check.  They are the protected entities.  A word can reveal one of
them just as well, e.g. a surname that hardly occurs without its address.  The
corpus tells how strongly: among the texts with a term, the share in which it
stands near the entity, on its line or the next to it, leaves ``-log2(share)``
bits of doubt about it.  Terms that leave less doubt than the threshold are
generalised wherever they occur.  Everything is built from Spark's own functions.

Copies say nothing new: equal texts count once, and texts made up mostly of
sentences that others have too are no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.shared import attach, rows_of_repeated_keys, saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Possessive repeats, and a start only where a run of characters starts or the
# last match ended, find the same matches in linear time and without recursion.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Terms have at least this many letters.
TERM_LETTERS = 4
# Dimension tables up to this many rows are sent to every task.
MAX_BROADCAST_ROWS = 100_000
# Texts are dealt into so many parts by their hash; one part tells the common words.
TEXT_PARTS = 16
# A line, or what of a long one fits into so many characters.
LINE = r"[^\n]{1,300}(?!\S)|[^\n]{1,300}"
# Texts that share more than this part of their sentences are copies.
COPY_SHARE = 0.8
# Matches whose positions are added up in one go.
RUN = 256


@dataclass(frozen=True)
class DisclosureLimits:
    """When a term reveals an entity.

    ``min_texts``: texts in which both occur, so that chance company does not
    count.  ``max_doubt_bits``: a term that leaves at most this much doubt about
    the entity is generalised; one bit means that every second text with the
    term holds the entity near it.
    """

    min_texts: int = 3
    max_doubt_bits: float = 1.0


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches as an array of ``start``, ``end`` (exclusive, in code points) and ``value``.

    The texts between the matches give the positions.  They are added up in
    runs, so that the time grows little faster than the number of matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
    )
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())

    def shift(state: Column, run: Column) -> Column:
        moved = F.transform(
            run["found"],
            lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")),
        )
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["runs"], F.array(moved)).alias("runs"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("runs"))

    def all_runs(found: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(found), F.lit(RUN)), lambda first: _placed(F.slice(found, first + 1, RUN)))
        return F.flatten(F.aggregate(runs, none, shift, lambda state: state["runs"]))

    # As the variable of a lambda, the matches are searched for once and not for each run.
    return F.transform(F.array(pairs), all_runs)[0]


SPAN = "struct<start:int,end:int,value:string>"


def _placed(pairs: Column) -> Column:
    """Spans of a run of matches, counted from the end of the match before it, and where the run ends."""

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")), step)


def digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def passes_luhn(number: Column) -> Column:
    """The check of payment cards: from the right, every second digit counts double."""
    backwards = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(backwards, place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def identifiers(text: Column) -> Column:
    """Spans of all direct identifiers, each with ``start``, ``rank`` (of its kind), ``end``, ``kind`` and ``value``."""
    found = {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)),
        "ip": F.filter(
            F.when(text.rlike(r"[0-9]\.[0-9]"), matches(text, IP)), lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
        ),
        "card": F.filter(
            F.when(text.rlike(r"[0-9][0-9 -]{12,}[0-9]"), matches(text, CARD)),
            lambda s: F.length(digits(s["value"])).between(14, 19) & passes_luhn(digits(s["value"])),
        ),
        "phone": F.filter(
            F.when(F.contains(text, F.lit("+")), matches(text, PHONE)), lambda s: F.length(digits(s["value"])).between(10, 15)
        ),
    }
    return F.concat(*(_named(spans, kind, rank) for rank, (kind, spans) in enumerate(found.items())))


def _named(spans: Column, kind: str, rank: int) -> Column:
    """Spans of one kind in the order of fields that sorts them; none if ``spans`` is null."""
    named = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
        ),
    )
    return F.coalesce(named, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>"))


def words(text: Column) -> Column:
    """Distinct lower-cased words that are long enough to be terms."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= TERM_LETTERS))


def _bounded(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_uses(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The number of distinct texts that hold each of ``terms``."""
    return (
        texts.select("text_key", F.explode("terms").alias("term"))
        .join(_bounded(terms.select("term")), "term")
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("uses"))
    )


def revealing_terms(company: DataFrame, texts: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Terms that reveal a protected entity, with the ``doubt_bits`` they leave.

    ``company`` has ``text_key``, ``entity`` and the ``terms`` near it;
    ``texts`` has ``text_key`` and ``terms`` of the whole corpus.

    Common words meet entities too.  Their uses in one part of the texts, a
    lower bound of all their uses, already leave too much doubt, so only the
    other terms are counted over the whole corpus.
    """
    together = saved(
        company.select("text_key", "entity", F.explode("terms").alias("term"))
        .distinct()
        .groupBy("entity", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= limits.min_texts)
    )
    most = together.groupBy("term").agg(F.max("together").alias("most"))
    one_part = texts.where(F.pmod("text_key", F.lit(TEXT_PARTS)) == 0)
    common = text_uses(one_part, most).join(most, "term").where(F.col("uses") > 2**limits.max_doubt_bits * F.col("most"))
    candidates = saved(most.join(common, "term", "left_anti").select("term"))
    if candidates.isEmpty():
        return together.select("term", F.lit(0.0).alias("doubt_bits")).limit(0)
    doubt = together.join(text_uses(texts, candidates), "term").withColumn("doubt_bits", F.log2(F.col("uses") / F.col("together")))
    return doubt.where(F.col("doubt_bits") <= limits.max_doubt_bits).groupBy("term").agg(F.min("doubt_bits").alias("doubt_bits"))


def entity_company(texts: DataFrame) -> DataFrame:
    """What stands near each identifier: ``text_key``, ``entity`` and ``terms``, one row for each line with one.

    Long lines are taken in pieces, so that near stays near.
    """

    def near(number: Column) -> Column:
        return F.array_join(F.slice("lines", F.greatest(number, F.lit(1)), F.when(number == 0, 2).otherwise(3)), "\n")

    lines = texts.select("text_key", F.regexp_extract_all("text", F.lit(LINE), F.lit(0)).alias("lines"))
    numbered = F.transform("lines", lambda line, number: F.struct(line.alias("line"), number.alias("number")))
    holding = F.filter(numbered, lambda n: n["line"].rlike("[@0-9]"))
    placed = F.explode(F.transform(holding, lambda n: F.struct(n["line"].alias("line"), near(n["number"]).alias("near"))))
    entities = F.array_distinct(F.transform(identifiers(F.col("at.line")), lambda s: F.xxhash64(s["kind"], s["value"])))
    found = lines.select("text_key", placed.alias("at")).select("text_key", "at.near", entities.alias("entities")).where(F.size("entities") > 0)
    return found.select("text_key", words(F.col("near")).alias("terms"), F.explode("entities").alias("entity"))


def near_copies(texts: DataFrame) -> DataFrame:
    """``text_key`` of the texts whose sentences mostly stand in other texts too."""
    sentences = texts.select("text_key", F.explode(F.split("text", r"\n+|[.!?]\s+")).alias("sentence"))
    sized = saved(sentences.select("text_key", F.xxhash64("sentence").alias("sentence"), F.length("sentence").alias("size")).distinct())
    shared = rows_of_repeated_keys(sized, ["sentence"]).groupBy("text_key").agg(F.sum("size").alias("shared"))
    whole = sized.groupBy("text_key").agg(F.sum("size").alias("whole"))
    return whole.join(shared, "text_key").where(F.col("shared") > COPY_SHARE * F.col("whole")).select("text_key")


def find_personal_data(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", limits: DisclosureLimits | None = None
) -> DataFrame:
    """``doc_id``, ``row_key``, ``identifiers`` and ``spans`` (identifiers and revealing terms) of every document.

    A null text is empty.  Spans carry ``start``, ``rank``, ``end``, ``kind``
    and ``value``, sorted; positions count code points.  ``row_key`` is
    :func:`content_key`; repeated rows each get their spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), content_key(id_col, text_col).alias("row_key"), text.alias("text"))
    found = saved(base.withColumn("identifiers", F.array_sort(identifiers(F.col("text")))).drop("text"))
    keyed = base.select(F.xxhash64("text").alias("text_key"), "text", "row_key")
    holders = found.where(F.size("identifiers") > 0).select("row_key").distinct()
    holding = keyed.join(_bounded(holders), "row_key", "left_semi")
    company = entity_company(holding).join(near_copies(holding), "text_key", "left_anti")
    corpus = keyed.select("text_key", words(F.col("text")).alias("terms"))
    revealing = saved(revealing_terms(company, corpus, limits or DisclosureLimits()).select("term"))
    if revealing.isEmpty():
        return found.select("doc_id", "row_key", "identifiers", F.col("identifiers").alias("spans"))
    holders = (
        base.select("row_key", F.explode(words(F.col("text"))).alias("term"))
        .join(_bounded(revealing), "term")
        .groupBy("row_key")
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("any_term"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("any_term"), F.lit(r")(?!\p{L})"))
    terms = (
        base.join(_bounded(saved(holders)), "row_key")
        .select("row_key", _named(matches(F.col("text"), pattern), TERM, len(KINDS)).alias("terms"))
        .dropDuplicates(["row_key"])
    )
    spans = F.array_sort(F.concat("identifiers", F.coalesce("terms", F.array_except("identifiers", "identifiers"))))
    return found.join(terms, "row_key", "left").select("doc_id", "row_key", "identifiers", spans.alias("spans"))


def content_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def generalised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        replaced = F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        free = span["start"] >= state["at"]
        return F.struct(
            F.when(free, span["end"]).otherwise(state["at"]).alias("at"), F.when(free, replaced).otherwise(state["out"]).alias("out")
        )

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))


def remove_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents with identifiers and revealing terms generalised; the columns stay the same."""
    found = find_personal_data(docs, id_col=id_col, text_col=text_col, **settings)
    found = found.where(F.size("spans") > 0).dropDuplicates(["row_key"]).withColumnRenamed("spans", "generalised_spans")
    placed = attach(docs, content_key(id_col, text_col), found, "row_key", ["generalised_spans"])
    text = F.when(F.col("generalised_spans").isNull(), F.col(text_col)).otherwise(generalised(F.col(text_col), F.col("generalised_spans")))
    return placed.withColumn(text_col, text).select(*docs.columns)
