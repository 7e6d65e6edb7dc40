"""Personal data in texts: fixed forms, and identifiers learned from the words before them.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

KINDS = ("email", "ip", "card", "phone", "other")

# Leftmost matches that do not overlap, written so that no text makes the search slow: runs are
# taken whole, and a search starts only where a run starts or the match before it ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Runs that new patterns are learned from: at least four digits among letters, digits and a few joining signs.
IDENTIFIER = r"(?<![A-Za-z0-9_@.+/-])(?=(?:[A-Za-z_@.+/-]*+[0-9]){4})[A-Za-z0-9_@.+/-]*[A-Za-z0-9]"
#: What counts behind a trusted pattern: any run with a digit or a joining sign inside.
ANY_IDENTIFIER = r"(?<![A-Za-z0-9_@.+/-])(?=[A-Za-z]*+[0-9_@.+/-])[A-Za-z0-9_@.+/-]*[A-Za-z0-9]"
#: A word with all signs up to the next letter or digit.
WORD_AND_SIGNS = r"(\p{L}++[^\p{L}\p{N}]{1,12}+)(?=[\p{L}\p{N}])"

Spans = "array<struct<start:bigint,kind:int,end:bigint,value:string,before:string>>"


def _running(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walks through an array with a place that starts at 0; an array of (at, parts array<kind>).

    ``step`` gives the next place and a part from the last place and an item. Items are taken in
    blocks, since adding to an array copies it: time would grow with the square of their number.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        at, part = step(done["at"], item)
        return F.struct(at.alias("at"), F.concat(done["parts"], F.array(part)).alias("parts"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("parts"))
        return F.concat(done, F.array(F.aggregate(block, start, add)))

    def walk(items: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(256)), lambda first: F.slice(items, first, 256))
        return F.aggregate(blocks, F.array(F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("parts"))), add_block)

    # Spark works out an expression anew for every use within a lambda, but a lambda's argument once.
    return F.element_at(F.transform(F.array(items), walk), 1)


def _parts(done: Column) -> Column:
    return F.flatten(F.transform(done, lambda block: block["parts"]))


def located(text: Column, pattern: str, kind: int, fits: Column) -> Column:
    """All matches of a pattern with their places in code points and the 60 characters before them.

    The texts between matches come from splitting at the same pattern; running sums of the lengths
    give the places. Texts for which ``fits`` is false hold no match and are not searched.
    """
    both = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        begin = at + F.length(part["gap"])
        end = begin + F.length(part["value"])
        return end, F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(60)).alias("before"))

    # The last gap has no match behind it.
    found = F.filter(both, lambda part: part["value"].isNotNull())
    span = "struct<start:bigint,kind:int,end:bigint,value:string,before:string>"
    return F.when(fits, _parts(_running(found, span, step))).otherwise(F.array().cast(Spans))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a number pass the check that card numbers end with."""
    weighed = F.transform(
        F.split(F.reverse(_digits(value)), ""), lambda digit, i: digit.try_cast("int") * (1 + i % 2))
    total = F.aggregate(weighed, F.lit(0), lambda done, n: done + F.coalesce(F.when(n > 9, n - 9).otherwise(n), F.lit(0)))
    return total % 10 == 0


def fixed_forms(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers, sorted by place."""
    small = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?$"
    emails = located(text, EMAIL, 0, F.contains(text, F.lit("@")))
    ips = F.filter(
        located(text, IP, 1, text.rlike(r"[0-9]\.[0-9]")),
        lambda span: F.forall(F.split(span["value"], r"\."), lambda part: part.rlike(small)))
    cards = F.filter(located(text, CARD, 2, text.rlike("[0-9][ -]?[0-9]")), lambda span: passes_luhn(span["value"]))
    phones = F.filter(
        located(text, PHONE, 3, F.contains(text, F.lit("+"))),
        lambda span: F.length(_digits(span["value"])).between(9, 15))
    return F.sort_array(F.concat(emails, ips, cards, phones))


def _digest(text: Column) -> Column:
    """Names a text, so that what was learned about it reaches every row that holds it."""
    return F.unhex(F.sha2(text, 256))


def _announced(found: DataFrame, identifier: str) -> DataFrame:
    """(digest, it, seed, pattern): seeds and other identifiers behind a word with its signs."""
    def outside_seeds(it: Column) -> Column:
        return ~F.exists("spans", lambda span: (span["start"] < it["end"]) & (span["end"] > it["start"]))

    seeds = F.transform("spans", lambda it: F.struct(it.alias("it"), F.lit(True).alias("seed")))
    others = F.transform(
        F.filter(located(F.col("body"), identifier, 4, F.lit(True)), outside_seeds),
        lambda it: F.struct(it.alias("it"), F.lit(False).alias("seed")))
    return found.select(_digest(F.col("body")).alias("digest"), F.explode(F.concat(seeds, others)).alias("place")).select(
        "digest", "place.it", "place.seed",
        F.lower(F.regexp_extract("place.it.before", r"(\p{L}+[^\p{L}\p{N}]{1,8})$", 1)).alias("pattern"),
    ).where("pattern <> ''")


def contextual_identifiers(found: DataFrame, least_confidence: float = 0.5, least_seeds: int = 3) -> DataFrame:
    """(digest, places): identifiers of no fixed form that follow words which announce personal data.

    ``found`` has texts ``body`` with an array ``spans`` of fixed forms: the seeds. A pattern is the word
    before an identifier with the signs between, such as ``account: ``. A pattern's confidence is the sum
    of its identifiers' scores over the times it occurs before anything in all texts; a seed's
    score is 1, any other identifier's is half the confidence of its best pattern, so that patterns
    don't vouch for themselves. Both are updated in turn until no confidence moves by 0.01, which
    the halving brings about within a few turns. A pattern with ``least_confidence`` and ``least_seeds``
    different seeds is trusted: whatever follows it and has a digit or a joining sign is returned, however
    short. ``digest`` names the text.
    """
    body = F.col("body")
    places = materialize(_announced(found, IDENTIFIER), "identifiers")
    edges = places.groupBy("pattern", F.col("it.value").alias("value")).agg(
        F.count(F.lit(1)).alias("times"), F.max("seed").alias("seed"))
    seeded = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(F.col("seeds") >= least_seeds)
    # How often such patterns occur at all, whatever follows them.
    runs = found.select(F.explode(F.regexp_extract_all(F.lower(body), F.lit(WORD_AND_SIGNS), F.lit(1))).alias("run"))
    word = lambda name: F.regexp_extract(name, r"^\p{L}+", 0)
    runs = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).withColumn("word", word("run"))
    # What follows a pattern may begin with a sign of its own, such as the plus of a phone number.
    sign = F.substring(F.col("run"), F.length("pattern") + 1, F.length("run"))
    uses = seeded.withColumn("word", word("pattern")).join(runs, "word").where(
        F.startswith("run", "pattern") & sign.rlike(r"^[._%@+/-]*$")).groupBy("pattern").agg(F.sum("n").alias("uses"))
    seeded = seeded.join(uses, "pattern", "left")
    graph = materialize(edges.join(seeded, "pattern"), "identifier-graph")
    scores = graph.select("value", "seed").groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    patterns = None
    while True:
        weighed = graph.join(scores, "value").groupBy("pattern").agg(
            (F.sum(F.col("times") * F.col("score")) / F.greatest(F.max("uses"), F.sum("times"))).alias("confidence"))
        if patterns is None:
            weighed = weighed.withColumn("moved", F.col("confidence"))
        else:
            last = patterns.select("pattern", F.col("confidence").alias("last"))
            weighed = weighed.join(last, "pattern").withColumn("moved", F.abs(F.col("confidence") - F.col("last"))).drop("last")
        patterns = materialize(weighed, "identifier-patterns")
        if (patterns.agg(F.max("moved")).first()[0] or 0) < 0.01:
            break
        scores = graph.join(patterns, "pattern").groupBy("value").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("confidence") / 2)).alias("score"))
    sure = patterns.where(F.col("confidence") >= least_confidence).select("pattern")
    # Without a trusted pattern there is nothing to look for in the texts again.
    behind = places if sure.isEmpty() else _announced(found, ANY_IDENTIFIER)
    return behind.where(~F.col("seed")).join(sure, "pattern").groupBy("digest").agg(F.collect_set("it").alias("places"))


def _with_identifiers(docs: DataFrame, text: str) -> DataFrame:
    """(row, spans, more) of every row of ``docs``; ``row`` holds all its columns."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), body.alias("body")).withColumn(
        "spans", fixed_forms(F.col("body")))
    more = materialize(contextual_identifiers(found.select("body", "spans")), "learned-identifiers")
    return found.join(more, _digest(F.col("body")) == more["digest"], "left").select(
        "row", "spans", F.coalesce("places", F.array().cast(Spans)).alias("more"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans, more): each document's personal data with places in code points, end exclusive.

    ``spans`` holds the fixed forms, kinds 0 to 3 of ``KINDS``; ``more`` the identifiers learned from
    context. NULL and empty texts hold none. What is found depends on the texts alone: repeated rows
    and rows that share a key or have none each get the spans of their own text.
    """
    return _with_identifiers(docs.select(key, text), text).select(F.col("row")[key].alias(key), "spans", "more")


def count_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("bigint")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by place and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        F.sort_array(spans), lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans as one."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.substring(text, (at + 1).cast("int"), (span["start"] - at).cast("int"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(gap, F.get(names, span["kind"]))).otherwise("")

    done = _running(F.sort_array(spans), "string", step)
    rest = F.substring(text, (F.element_at(done, -1)["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(_parts(done), ""), rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; all rows and columns stay."""
    masked = mask_spans(F.col("row")[text], F.concat("spans", "more"))
    return _with_identifiers(docs, text).select(
        *(masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
