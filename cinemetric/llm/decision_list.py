"""Learned quality rules: an ordered list of threshold tests over text statistics.

Rules are learned by sequential covering. A rule grows one threshold test at a time, each
the one that best separates poor texts from good ones among the rows the rule still
covers, and is then pruned on rows it has not seen. Rows it covers are set aside and the
next rule is learned on the rest. The result is one Spark ``CASE WHEN`` expression that a
person can read. Everything runs as DataFrame expressions and small aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Rates the rules may test, from the counts that ``statistics`` gives.
RATES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
}
#: Columns that ``statistics`` makes.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: Candidate thresholds for each rate.
CUTS = 48


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals and n_marks of the whole text.

    ``n_repeat_words`` counts the words inside three-word windows that the text has twice
    or more. The windows' hashes are packed with their positions into one number each and
    sorted, so repeats are neighbours and a long text costs little more than its length.
    Packing shortens the hashes of long texts, so the repeats found are compared again by whole hashes.
    Columns of the names made here are replaced; all others stay.
    """
    kept = [c for c in docs.columns if c != "text" and c not in COUNTS]
    others = ["row"]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("text"), F.expr(
        r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("words"))
    # Binding the number of position bits to a lambda's variable computes it once for a text.
    packed = words.select(
        *others, "text", "words", F.size("words").alias("n_words"), F.expr(
            """transform(array(length(bin(size(words)))), bits -> sort_array(
                 transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                   shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), bits) | i)))[0]""").alias("packed"))
    # Neighbours with the same hash are repeats; their positions are the low bits.
    likely = packed.select(*others, "text", "words", "n_words", F.expr(
        """transform(array(length(bin(n_words))), bits -> sort_array(transform(
             filter(packed, (x, i) -> shiftrightunsigned(x, bits) <=> shiftrightunsigned(get(packed, i + 1), bits)
                    or shiftrightunsigned(x, bits) <=> shiftrightunsigned(get(packed, i - 1), bits)),
             x -> int(x & (shiftleft(1L, bits) - 1)))))[0]""").alias("likely"))
    places = likely.select(*others, "text", "n_words", F.expr(
        """transform(array(sort_array(transform(likely, i -> struct(
                 xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS hash, i AS i)))), found -> sort_array(transform(
             filter(found, (x, k) -> x.hash <=> get(found, k + 1).hash or x.hash <=> get(found, k - 1).hash),
             x -> x.i)))[0]""").alias("again"))
    lines = F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')")
    lined = places.select("*", lines.alias("lines"))
    return lined.select(
        "row.*", F.col("n_words").cast("long"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(again) = 0, 0L, 3L + aggregate(
                  zip_with(slice(again, 1, size(again) - 1), slice(again, 2, size(again) - 1), (a, b) -> bigint(least(b - a, 3))),
                  0L, (sum, x) -> sum + x))""").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"))


@dataclass(frozen=True)
class Test:
    """One threshold on one rate."""
    rate: str
    above: bool
    cut: float

    def column(self) -> Column:
        rate = F.expr(RATES[self.rate])
        return rate > self.cut if self.above else rate <= self.cut


@dataclass
class DecisionList:
    """Rules for poor texts, tried in order; a text that none covers is good."""
    rules: list[tuple[Test, ...]] = field(default_factory=list)

    def column(self) -> Column:
        """1-based number of the first rule that covers the row, or 0."""
        first = F.lit(0)
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            first = F.when(covers(rule), F.lit(number)).otherwise(first)
        return first


def covers(rule: tuple[Test, ...]) -> Column:
    column = F.lit(True)
    for test in rule:
        column = column & test.column()
    return column


def _counts(rows: DataFrame) -> tuple[int, int]:
    found = rows.agg(F.sum(F.col("poor")).alias("poor"), F.sum(1 - F.col("poor")).alias("good")).first()
    return found["poor"] or 0, found["good"] or 0


def _best_test(rows: DataFrame, cuts: dict[str, list[float]], poor: int, good: int) -> Test | None:
    """The test with the highest information gain over the covered rows."""
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("rate"), sum(
        (F.expr(RATES[name]) > cut).cast("int") for cut in cuts[name]).alias("cell")) for name in RATES]))
    table: dict[str, list[list[int]]] = {name: [[0, 0] for _ in range(len(cuts[name]) + 1)] for name in RATES}
    for r in rows.select("poor", cells.alias("c")).groupBy("c.rate", "c.cell", "poor").count().collect():
        table[r["rate"]][r["cell"]][0 if r["poor"] else 1] += r["count"]
    best, found = 0.0, None
    for name, cells_of in table.items():
        low = [0, 0]
        for cut, (p, n) in zip(cuts[name], cells_of):
            low = [low[0] + p, low[1] + n]
            for above, (p, n) in ((False, low), (True, (poor - low[0], good - low[1]))):
                gain = p * (log2(p / (p + n)) - log2(poor / (poor + good))) if p else 0.0
                if gain > best * (1 + 1e-9):
                    best, found = gain, Test(name, above, cut)
    return found


def learn(rows: DataFrame, most_rules: int = 8, most_tests: int = 3, least_precision: float = 0.8) -> DecisionList:
    """Learn a list from ``rows``: statistics with poor (0 or 1) and grow (boolean).

    Rules grow on the rows with ``grow`` and are pruned on the others. Learning stops when
    a pruned rule is right for less than ``least_precision`` of the other rows it covers.
    """
    steps = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    found = rows.agg(*[F.percentile_approx(F.expr(rate), steps, 10_000).alias(name) for name, rate in RATES.items()]).first()
    cuts = {name: sorted({x for x in found[name] or [] if x is not None}) for name in RATES}
    learned = DecisionList()
    while len(learned.rules) < most_rules:
        left = rows.filter(learned.column() == 0)
        rule: tuple[Test, ...] = ()
        while len(rule) < most_tests:
            covered = left.filter("grow").filter(covers(rule))
            poor, good = _counts(covered)
            test = _best_test(covered, cuts, poor, good) if poor and good else None
            if test is None:
                break
            rule += (test,)
        checks = left.filter("not grow").agg(*[F.sum(F.when(covers(rule[:k]), value)).alias(f"{name}{k}")
                                               for k in range(1, len(rule) + 1)
                                               for name, value in (("poor", F.col("poor")), ("all", F.lit(1)))]).first() \
            if rule else {}
        worth = [((2 * (checks[f"poor{k}"] or 0) - (checks[f"all{k}"] or 0)) / max(1, checks[f"all{k}"] or 0), -k)
                 for k in range(1, len(rule) + 1)]
        if not worth or max(worth)[0] < 2 * least_precision - 1:
            return learned
        learned.rules.append(rule[:-max(worth)[1]])
    return learned


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DecisionList:
    """Learn from up to ``most_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 poor). Without rows of both kinds the
    list is empty and every text counts as good.
    """
    picked = labels.filter("quality in (0, 1) and doc_id is not null").select(
        "doc_id", (1 - F.col("quality")).cast("int").alias("poor")).orderBy(F.xxhash64("doc_id"), "poor").limit(most_rows)
    # At most most_rows pairs of numbers, so this side always fits.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .withColumn("grow", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(3)) > 0)
    rows = materialize(statistics(rows), "labelled-statistics")
    learned = learn(rows.coalesce(4))
    discard(rows)
    return learned


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` without its text, with statistics, base_failed, rule and kept.

    Texts of under 50 words, or with over half of their words in repeated three-word
    windows, fail whatever the rules say. ``rule`` is the rule that covers the text, 0 if
    none. NULL texts have no words. Columns of these names in ``docs`` are replaced.
    """
    made = {*COUNTS, "base_failed", "rule", "kept"}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics(docs.select(*[c for c in docs.columns if c not in made])) \
        .withColumns({"base_failed": failed, "rule": rules.column()}) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the learned quality rules for every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judge(docs.select("doc_id", "text"), fit(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
