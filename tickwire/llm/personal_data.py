"""Personal data by bootstrapping from context, with built-in functions only.

Strict rules find the seeds: email and IP addresses, card and phone numbers. The words around a seed, or around any
other token that looks like an identifier, are its patterns. Patterns and identifiers form a graph that is scored in
turns: a pattern is as reliable as the identifiers that it surrounds, and an identifier as its best reliable pattern.
So "reach me at", once seen before enough addresses, finds a handle that no rule describes, and that handle may vouch
for further patterns (compare Agichtein and Gravano's Snowball).
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tickwire.llm.corpus import ROW_KEY, join_on_row_key, doc_id, let, text_hash
from tickwire.scale.joins import skew_aware_join, materialize_join_side
from tickwire.scale.threads import ensure_min_partitions
from tickwire.storage.folders import empty_frame, materialize


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), luhn),
        lit(0),
        lambda a, b: a + b,
    )
    return length(_extract_digits(match)).between(13, 19) & (total % 10 == 0)


class Rule(NamedTuple):
    """What a kind of span looks like, a character that it must contain, and a test of each match."""

    pattern: str
    needs: str = ""
    accepts: Callable[[Column], Column] = lambda _: lit(True)


# Look-behinds and possessive quantifiers change no match here. On long runs they keep time linear and the stack flat.
SEED_RULES = {
    "email": Rule(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Rule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", "", _is_card),
    "phone": Rule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
}
DISCOVERED_KIND = "identifier"
# A whole token of six characters or more with a digit, an underscore or an at sign in it.
_CANDIDATE_RULE = Rule(
    r"(?<![\w.%+@/-])(?=[A-Za-z.%+/-]*+[0-9_@])[\w.%+@/-]{5,}[A-Za-z0-9]"
)
KINDS = [*SEED_RULES, DISCOVERED_KIND]
_CONTEXT_CHARS = 48
# Confidences are whole thousandths, so that their sums do not depend on the order of adding.
_MAX_CONFIDENCE = 1000


def _find_matches(kind: str, rule: Rule) -> Column:
    """Every match of a rule in `text`, with its context and how far its end is from that of the one before."""

    def describe(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, number: struct(
                lit(KINDS.index(kind)).alias("kind"),
                number.alias("number"),
                (length(gaps[number]) + length(match)).alias("advance"),
                length(match).alias("length"),
                when(rule.accepts(match), xxhash64(lower(match))).alias("instance"),
                right(gaps[number], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[number + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        described = let(
            split("text", rule.pattern), lambda gaps: describe(matches, gaps)
        )
        return when(array_size(matches) > 0, described).otherwise(array())

    found = regexp_extract_all("text", lit(rule.pattern), 0)
    return let(when(col("text").contains(rule.needs), found), with_gaps)


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _context_patterns(second_last: Column, last: Column, following: Column) -> Column:
    """The word before a place, the two words before it, and the words on either side. Null where one is missing."""
    short = concat(last, lit(" _"))
    blank = lit(" ")
    return array(
        short, concat(second_last, blank, short), concat(short, blank, following)
    )


def _mention_patterns() -> Column:
    """The patterns of a mention, as far as there are any."""
    second_last, last = (
        try_element_at(_words("before"), lit(place)) for place in (-2, -1)
    )
    return array_compact(_context_patterns(second_last, last, get(_words("after"), 0)))


def find_mentions(documents: DataFrame) -> DataFrame:
    """A row for each seed, and for each candidate that overlaps none, with its `instance` and `patterns`."""
    rules = {**SEED_RULES, DISCOVERED_KIND: _CANDIDATE_RULE}
    matches = inline(
        concat(*(_find_matches(kind, rule) for kind, rule in rules.items()))
    )
    rows = ensure_min_partitions(documents.select(doc_id(), "text")).select(
        "doc_id", text_hash(), matches
    )

    in_text = Window.partitionBy(*ROW_KEY).orderBy("start", "kind")
    backwards = Window.partitionBy(*ROW_KEY).orderBy(desc("start"), desc("kind"))
    seed = col("kind") < len(SEED_RULES)
    overlaps = (F.max(when(seed, col("end"))).over(in_text) > col("start")) | (
        F.min(when(seed, col("start"))).over(backwards) < col("end")
    )
    return (
        rows.distinct()
        .repartition(*ROW_KEY)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
            ),
        )
        .withColumn("start", col("end") - col("length"))
        .filter(col("instance").isNotNull())
        .withColumn("hidden", ~seed & coalesce(overlaps, lit(False)))
        .filter("NOT hidden")
        .select(
            *ROW_KEY,
            "kind",
            "start",
            "end",
            "instance",
            seed.alias("seed"),
            _mention_patterns().alias("patterns")
        )
    )


def _pattern_frequencies(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """The `share` that each given `pattern` has among the patterns of all places after a word, in distinct texts."""
    wanted, count = materialize_join_side(
        patterns.select("pattern", col("pattern").alias("wanted"))
    )
    if not count:
        return empty_frame(documents.sparkSession, "pattern string, share double")
    words = col("words")
    missing = lit(None).cast("string")
    neighbours = arrays_zip(
        concat(array(missing), words).alias("second_last"),
        words.alias("last"),
        F.slice(words, 3, size(words)).alias("following"),
    )
    texts = documents.select("text").dropna().distinct()
    places = texts.select(_words("text").alias("words")).select(inline(neighbours))
    everywhere = places.select(
        explode(_context_patterns(*map(col, places.columns))).alias("pattern")
    ).dropna()
    # All other patterns are counted together under a null, for the total.
    counts = materialize(
        everywhere.join(wanted, "pattern", "left")
        .groupBy(col("wanted").alias("pattern"))
        .count()
    )
    total = counts.agg(F.sum("count")).first()[0]
    return counts.dropna().select("pattern", (col("count") / total).alias("share"))


def select_reliable_patterns(
    documents: DataFrame,
    mentions: DataFrame,
    turns: int = 3,
    min_confidence: float = 0.8,
    prior: int = 2,
) -> DataFrame:
    """Each `pattern` whose `confidence` reaches `min_confidence` after so many turns over the graph.

    That is the mean confidence of its distinct known identifiers and of `prior` imaginary wrong ones, so a pattern
    needs support. Unknown candidates are unlabelled: only as many of them count as wrong as the pattern would have
    known ones by chance, going by its share of the documents' words. So one that attracts known identifiers well above
    the base rate qualifies with any number of unknown ones, and a word that is merely common has to be precise.

    An identifier counts once, however many copies of its document there are.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "instance", "seed")
    edges = materialize(
        edges.groupBy("pattern", "instance").agg(bool_or("seed").alias("seed"))
    )
    needed = round(min_confidence * _MAX_CONFIDENCE)

    # A share matters only to a pattern that has a candidate, and that would qualify if all of them were certain.
    sizes = edges.groupBy("pattern").agg(
        F.count("*").alias("size"), bool_and("seed").alias("all_seeds")
    )
    at_best = col("size") * _MAX_CONFIDENCE / (col("size") + prior)
    shares = _pattern_frequencies(
        documents, sizes.filter(~col("all_seeds") & (at_best >= needed))
    )

    def score(vouched: DataFrame) -> DataFrame:
        trust = when(col("seed"), _MAX_CONFIDENCE).otherwise(col("trust"))
        tallies = (
            F.sum(trust).alias("trust"),
            F.count(trust).alias("known"),
            F.count("*").alias("size"),
        )
        patterns = materialize(vouched.groupBy("pattern").agg(*tallies))
        known = col("known")
        by_chance = col("share") * patterns.agg(zeroifnull(F.sum(known))).first()[0]
        wrong = least(col("size") - known, by_chance)
        confidence = floor(col("trust") / (known + wrong + prior)).alias("trust")
        scored = (
            patterns.filter(known > 0)
            .join(shares, "pattern", "left")
            .select("pattern", confidence)
        )
        return materialize(scored.filter(col("trust") >= needed))

    patterns = score(edges.withColumn("trust", lit(None).cast("long")))
    for _ in range(turns - 1):
        found = skew_aware_join(edges.filter("NOT seed"), patterns, ["pattern"])
        instances = found.groupBy("instance").agg(F.max("trust").alias("trust"))
        patterns = score(skew_aware_join(edges, instances, ["instance"], "left"))
    return patterns.select(
        "pattern", (col("trust") / _MAX_CONFIDENCE).alias("confidence")
    )


def find_personal_data(
    documents: DataFrame, turns: int = 3, min_confidence: float = 0.8
) -> DataFrame:
    """For each row: `doc_id` and its `spans` of `kind`, `start` and `end`, in the order of KINDS and then by start.

    Positions count code points, and the end is excluded. Seeds are the leftmost matches of each rule that do not
    overlap each other, less those that fail its test. A DISCOVERED span is a candidate inside a reliable pattern.

    Null and empty texts have no spans, and long ones are searched whole. Repeated rows get the same answer and
    teach once, and rows without an id are searched like any other. Texts are shuffled once at most, to drop copies.
    """
    mentions = materialize(find_mentions(documents))
    candidates = mentions.filter("NOT seed").withColumn("pattern", explode("patterns"))
    patterns = select_reliable_patterns(documents, mentions, turns, min_confidence)
    discovered = skew_aware_join(candidates, patterns, ["pattern"], "left_semi")
    spans = (
        mentions.filter("seed")
        .unionByName(discovered.drop("pattern"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(struct("kind", "start", "end"))).alias("spans"))
    )
    named = transform(
        "spans", lambda span: span.withField("kind", lit(KINDS)[span["kind"]])
    )
    return join_on_row_key(documents.select(doc_id(), text_hash()), spans).select(
        "doc_id", coalesce(named, array()).alias("spans")
    )
