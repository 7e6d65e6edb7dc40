"""Quality rules: plain text measures and an n-gram likelihood ratio against trusted documents.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

BUCKETS = 1 << 13
#: Documents are dealt into so many parts by key; none is scored by trusted documents of its own part.
PARTS = 10
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word: runs of characters other than ASCII white space; none for NULL."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(body != "", F.transform(F.split(body, WHITE_SPACE), lambda word: F.xxhash64(word))).otherwise(
        F.array().cast("array<bigint>"))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds words (their hashes), n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    ``n_symbols`` counts ``# * $ % & | < >``. ``n_dup_lines`` counts lines with a word that equal an
    earlier line. ``n_repeat_words`` counts the words in runs of three that the text holds more than
    once, the first time included. All are 0 for NULL and empty texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    # Runs sorted by hash: those that repeat are neighbours. Most texts repeat none and skip this.
    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i")))))

    def same(k: Column, other: Column) -> Column:
        return F.coalesce(F.get("placed", k)["run"] == F.get("placed", other)["run"], F.lit(False))

    repeated = F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("placed") - 1), lambda k: same(k, k - 1) | same(k, k + 1)),
        lambda k: F.get("placed", k)["i"],
    ))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda done, i: F.struct(
            (done["n"] + i + 3 - F.greatest(done["upto"], i)).alias("n"), (i + 3).alias("upto")),
        lambda done: done["n"],
    )
    return (
        docs.withColumn("words", word_hashes(F.col(text)))
        .withColumns({
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length(F.regexp_replace(body, WHITE_SPACE, "")).cast("bigint"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "lines": lines,
            "runs": runs,
        })
        .withColumns({
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
            "placed": placed,
        })
        .withColumn("n_repeat_words", F.when(F.col("placed").isNull(), 0).otherwise(covered).cast("bigint"))
        .drop("lines", "runs", "placed")
    )


def gram_buckets(words: str = "words") -> Column:
    """Hash buckets of a text's words and of its pairs of neighbouring words."""
    others = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(words, 1, others), F.slice(words, 2, others), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))
    return F.transform(F.concat(words, pairs), lambda gram: F.pmod(gram, F.lit(BUCKETS)).cast("int"))


def log_ratios(corpus: DataFrame, text: str = "text") -> DataFrame:
    """(group, part, ratios): per bucket, the log of its share in trusted documents over its share in the group.

    ``corpus`` has ``group``, ``part`` and ``is_trusted`` besides the text. The trusted documents of
    a part are left out of that part's ratios. Trusted shares are smoothed by ``BUCKETS`` n-grams
    dealt as in the whole group: the fewer trusted ones there are, the nearer all ratios come to 0.
    Tasks count buckets before anything is shuffled.
    """
    grams = corpus.select(
        "group", F.when(F.col("is_trusted"), F.col("part")).alias("part"), word_hashes(F.col(text)).alias("words")
    ).select("group", "part", F.explode(gram_buckets()).alias("bucket"))
    counts = materialize(grams.groupBy("group", "bucket").agg(
        F.count(F.lit(1)).alias("corpus"),
        F.array(*(F.count_if(F.col("part") == part) for part in range(PARTS))).alias("trusted")), "n-gram-counts")
    # Buckets without n-grams get a row too, so that a bucket's number is its place in the ratios.
    places = counts.select("group").distinct().select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("bucket"))
    none = F.array_repeat(F.lit(0).cast("bigint"), PARTS)
    filled = places.join(counts, ["group", "bucket"], "left").select(
        "group", "bucket", F.coalesce("corpus", F.lit(0)).alias("corpus"), F.coalesce("trusted", none).alias("trusted"))
    in_all = F.aggregate("trusted", F.lit(0).cast("bigint"), lambda done, n: done + n)
    others = filled.select("group", "bucket", "corpus", in_all.alias("all"), F.posexplode("trusted").alias("part", "own")).select(
        "group", "part", "bucket", "corpus", (F.col("all") - F.col("own")).alias("trusted"))
    tables = others.groupBy("group", "part").agg(
        F.sum("corpus").alias("total"), F.sum("trusted").alias("trusted_total"), F.count_if(F.col("corpus") > 0).alias("used"),
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("counts"),
    )

    def ratio(n: Column) -> Column:
        share = (n["corpus"] + 1) / (F.col("total") + F.col("used"))
        return F.ln((n["trusted"] / share + BUCKETS) / (F.col("trusted_total") + BUCKETS)).cast("float")

    return tables.select("group", "part", F.transform("counts", ratio).alias("ratios"))


def least_ratios(scored: DataFrame, groups: DataFrame, weight: int = 20) -> DataFrame:
    """(group, least): the log ratio under which a text lies far outside the trusted ones of its group.

    That is three times the distance between their quartiles below the lower one. ``scored`` holds
    the trusted documents. Quartiles are exact for ratios rounded to thousandths, so they do not
    depend on how rows are dealt. Those of a group are averaged with those of all trusted documents,
    which weigh as much as ``weight`` documents; their lower quartile counts as 0 if it is above.
    """
    def quartiles(by: list[str]) -> DataFrame:
        q = F.percentile(F.round("log_ratio", 3), [0.25, 0.75])
        return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
            *by, "n", F.get("q", F.lit(0)).alias("low"), (F.get("q", F.lit(1)) - F.get("q", F.lit(0))).alias("width"))

    whole = quartiles([]).first()
    if not whole.n:
        return groups.select("group", F.lit(None).cast("double").alias("least"))
    n = F.coalesce("n", F.lit(0))

    def blended(own: str, of_all: float) -> Column:
        return (n * F.coalesce(own, F.lit(0.0)) + weight * of_all) / (n + weight)

    return groups.join(quartiles(["group"]), "group", "left").select(
        "group", (blended("low", min(whole.low, 0.0)) - 3 * blended("width", whole.width)).alias("least"))


def _sent_if_small(table: DataFrame, most: int = 1000) -> DataFrame:
    """Sends a written table of group figures to every task if it has at most ``most`` rows (some 32 MB of ratios)."""
    return F.broadcast(table) if table.count() <= most else table


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", group: str | None = None
) -> DataFrame:
    """(key, the text measures, base_failed, log_ratio, kept) for every document.

    ``trusted`` holds the keys of documents known to be good. ``log_ratio`` is the mean over a
    text's words and word pairs of how much likelier they are in trusted documents than in the
    corpus. Both are counted within each value of the column ``group``, such as the language, so
    that a group with few trusted documents is not taken for a bad one; the fewer there are, the
    nearer it is to 0. Documents far below the trusted ones of their group are not kept. ``base_failed``
    marks texts with under 50 words or with over half of them in repeated runs; those are never
    kept. NULL texts count as empty, rows with a NULL key are judged by their text alone, NULL
    groups form one group with empty ones, and repeated rows stay.
    """
    # The list of trusted documents grows with the corpus, so it is never sent whole to every task.
    marks = trusted.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("is_trusted", F.lit(True))
    name = F.coalesce(F.col(group).cast("string"), F.lit("")) if group else F.lit("")
    dealt = docs.select(key, text, name.alias("group"), F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int").alias("part"))
    ratios = materialize(log_ratios(dealt.join(marks.hint("merge"), key, "left"), text), "n-gram-ratios")
    total = F.aggregate(gram_buckets(), F.lit(0.0), lambda done, bucket: done + F.get("ratios", bucket))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_ratio"]
    scored = materialize(
        with_text_measures(dealt, text).drop(text).join(_sent_if_small(ratios), ["group", "part"], "left")
        .withColumn("log_ratio", F.coalesce(total / F.greatest(2 * F.col("n_words"), F.lit(1)), F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .select(key, "group", *measures), "quality-scores")
    least = materialize(least_ratios(
        scored.where(~F.col("base_failed")).join(marks.hint("merge"), key), scored.select("group").distinct()), "least-ratios")
    return scored.join(_sent_if_small(least), "group", "left").select(
        key, *measures,
        (~F.col("base_failed") & F.coalesce(F.col("log_ratio") >= F.col("least"), F.lit(True))).alias("kept"))
