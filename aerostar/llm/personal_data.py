"""Personal data in texts: patterns first, then identifiers known by their surroundings.

Addresses and numbers of a fixed form are found by pattern. They are the seeds
of a bootstrap: the words around them become lexical patterns, patterns are
scored by how purely they surround known identifiers of one kind, and the
tokens that good patterns surround become identifiers themselves. Spark scores
patterns and instances in turn until a round finds nothing new.

Everything here is built from DataFrame functions. Positions are code points,
the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.lineage import cut

# One pattern for each kind. Possessive quantifiers and the look at what stands
# before keep the search linear in long runs without changing what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for the pattern to be worth a search.
NEEDS = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)

# A token that could be an identifier: it holds a digit or an @.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT_CHARS = 60
# These stand for the missing words before the start and after the end of a text.
START, END = "\x02", "\x03"
LEAST_SUPPORT = 5
CONFIDENCE = 0.9


def located(text: Column, pattern: str) -> Column:
    """All matches as an array of (value, start, end). What lies between the matches gives their places."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    step = lambda state, pair: F.struct(
        (state["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
        F.concat(state["found"], F.array(F.struct(
            pair["value"].alias("value"), (state["at"] + F.length(pair["gap"])).alias("start"),
            (state["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("end")))).alias("found"))
    pairs = F.transform(values, lambda value, i: F.struct(F.get(gaps, i).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<value:string,start:int,end:int>>")
    return F.when(F.size(values) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits(value)).between(13, 19), luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind. Matches that fail their check are dropped."""
    spans = F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: valid(kind, s["value"])),
                        lambda s: F.struct(F.lit(kind).alias("kind"), s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end")))
    wanted = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    return F.when(wanted, spans).otherwise(F.array().cast("array<struct<kind:string,value:string,start:int,end:int>>"))


def base_spans(text: Column) -> Column:
    """All identifiers of a fixed form as an array of (kind, value, start, end), by kind and place."""
    return F.concat(*[spans_of(kind, text) for kind in KINDS])


def surroundings(text: Column, start: Column, end: Column) -> Column:
    """Two patterns in small letters: the two words before a span and the two after it, as far as they fit."""
    before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
    after = F.substring(text, end + 1, F.lit(CONTEXT_CHARS))
    before = F.concat(F.when(start <= CONTEXT_CHARS, f"{START} {START} ").otherwise(""), before)
    after = F.concat(after, F.when(F.length(text) - end <= CONTEXT_CHARS, f" {END} {END}").otherwise(""))
    words = (F.regexp_extract(before, r"((?:\S+\s+)?\S+)\s*$", 1), F.regexp_extract(after, r"^\s*(\S+(?:\s+\S+)?)", 1))
    return F.array(*[F.when(w != "", F.concat(F.lit(side), F.lower(w))).otherwise("") for side, w in zip("<>", words)])


def bootstrap(seen: DataFrame) -> DataFrame:
    """Identifiers that only their surroundings give away: (value, kind).

    ``seen`` has a row for each pattern around a token or seed: ``value``, ``kind``
    (NULL if unknown) and ``pattern``. In each round a pattern's confidence for
    a kind is the share of its distinct values known to be of that kind, and a
    value's is that of its best pattern. Values above ``CONFIDENCE`` join the
    known ones. A pattern needs ``LEAST_SUPPORT`` known values.
    """
    graph = cut(seen.where("pattern != ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    found = graph.select("value", "kind").limit(0)
    while True:
        known = graph.join(found.withColumnRenamed("kind", "new_kind"), "value", "left").withColumn("kind", F.coalesce("kind", "new_kind")).drop("new_kind")
        sizes = known.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        totals = sizes.groupBy("pattern").agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("best"))
        good = totals.where((F.col("best.n") >= LEAST_SUPPORT) & (F.col("best.n") >= CONFIDENCE * F.col("all"))).select("pattern", F.col("best.kind").alias("new_kind"))
        fresh = known.where("kind is null").join(good, "pattern").groupBy("value").agg(F.max("new_kind").alias("kind"))
        grown = cut(found.union(fresh).distinct())
        if grown.count() == found.count():
            return found
        found = grown


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with ``base`` and ``spans``, arrays of (kind, value, start, end) by kind and place.

    ``base`` holds what the patterns find; ``spans`` adds what the bootstrap
    finds outside of them. NULL counts as empty text and holds nothing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    other = F.when(text.rlike("[0-9@]"), located(text, TOKEN)).otherwise(F.array().cast("array<struct<value:string,start:int,end:int>>"))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).select("id", "text", base_spans(F.col("text")).alias("base"), other.alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    with_context = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        kind(s).alias("kind"), s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end"),
        surroundings(F.col("text"), s["start"], s["end"]).alias("patterns")))
    rows = cut(rows.select("id", "base", F.concat(with_context(F.col("base"), lambda s: s["kind"]),
                                                 with_context(free, lambda s: F.lit(None).cast("string"))).alias("places")))
    places = rows.select("id", F.explode("places").alias("p")).select("id", "p.*")
    found = bootstrap(places.select("value", "kind", F.explode("patterns").alias("pattern")))
    added = (places.where("kind is null").drop("kind").join(found, "value").groupBy("id")
             .agg(F.collect_list(F.struct("kind", "value", "start", "end")).alias("added")))
    order = lambda a, b: F.when(rank(a) != rank(b), rank(a) - rank(b)).otherwise(a["start"] - b["start"])
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"), order))
    return rows.join(added, "id", "left").select(F.col("id").alias(id_column), "base", spans.alias("spans"))
