r"""Personal data in texts: plain patterns first, then identifiers that stand in the same places.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked (ranges, number of digits, Luhn's checksum). They are the
seeds of a search for identifiers of other forms: the words before a seed are
a context, and a context that mostly comes before known personal data vouches
for what else follows it. Contexts and the identifiers after them form a graph.
Each round scores contexts by their identifiers and identifiers by their
contexts; what follows the contexts with a high score at the end is reported.

Everything is built from Spark SQL functions. Patterns start only where a run
of matching characters starts or the last match ended (\G), which keeps them
linear in texts without white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.stored import stored

KINDS = ["email", "ip", "card", "phone", "identifier"]  # the order of spans with the same start
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z@._%+-]*+[0-9])[A-Za-z0-9@._%+-]{6,}+"
BEFORE = r"^[\"'(]*+\s*+(\S++\s++\S++)"  # in the reversed text
SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
ROUNDS, LEAST_KNOWN, CONFIDENT = 3, 5, 0.8
PART = 256  # array elements that are added up at a time


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    each = F.split(F.reverse(digits(value)), "")
    total = F.aggregate(F.transform(F.filter(each, lambda x: x != ""), lambda x, at: F.when(at % 2 == 0, x.cast("int")).otherwise(
        (x.cast("int") * 2) % 10 + F.floor(x.cast("int") / 5).cast("int"))), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def in_parts(items: Column, begin: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``aggregate`` over parts of ``items``: one result for each part, which starts where the part before it ended.

    A result that is built up by appending is copied at every step. Short parts keep that cost in proportion to the items.
    """
    def added_up(every: Column) -> Column:
        starts = F.when(F.size(every) > 0, F.sequence(F.lit(1), F.size(every), F.lit(PART))).otherwise(F.array().cast("array<int>"))
        return F.aggregate(starts, F.array(begin), lambda done, at: F.concat(done, F.array(
            step(F.element_at(done, -1), F.slice(every, at, F.lit(PART))))))

    return F.transform(F.array(items), added_up)[0]  # bound to a name, or it would be computed again for each part


def spans(text: Column, needs: str, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """All valid matches with their places in code points. Only texts that hold ``needs`` are searched.

    Matches and the gaps between them alternate, so their lengths add up to every match's place.
    """
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    state = f"struct<at:int,found:{SPANS}>"
    begin = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state)

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"),
                        F.lower(F.reverse(F.regexp_extract(F.reverse(part["gap"]), BEFORE, 1))).alias("before"))
        keep = part["value"].isNotNull() & valid(part["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found")).cast(state)

    def part_step(before: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(before["at"].alias("at"), F.array().alias("found")).cast(state), step)

    return F.when(F.regexp_like(text, F.lit(needs)), F.flatten(F.transform(in_parts(both, begin, part_step), lambda x: x["found"]))).otherwise(
        F.array().cast(SPANS))


def known_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that has a pattern of its own."""
    between = lambda value, low, high: F.length(digits(value)).between(low, high)
    return {
        "email": spans(text, "@", EMAIL, "email", lambda value: F.lit(True)),
        "ip": spans(text, r"[0-9]\.[0-9]", IP, "ip", lambda value: F.forall(
            F.split(value, r"\."), lambda part: (F.length(F.ltrim(F.lit("0"), part)) <= 3) & (F.right(part, F.lit(4)).cast("int") <= 255))),
        "card": spans(text, "[0-9]", CARD, "card", lambda value: F.when(between(value, 12, 19), passes_luhn(value)).otherwise(False)),
        "phone": spans(text, r"\+[0-9]", PHONE, "phone", lambda value: between(value, 9, 15)),
    }


def confident_contexts(seen: DataFrame) -> DataFrame:
    """Contexts that vouch for what follows them, from rows (before, value, known)."""
    edges = stored(seen.groupBy("before", "value").agg(F.max(F.col("known").cast("double")).alias("known")), "contexts")
    values = edges.groupBy("value").agg(F.max("known").alias("score"))
    for _ in range(ROUNDS):
        contexts = stored(edges.join(values, "value").groupBy("before")
                          .agg(F.avg("score").alias("confidence"), F.sum("known").alias("n_known")).where(F.col("n_known") >= LEAST_KNOWN),
                          "context_scores")
        values = edges.join(contexts, "before", "left").groupBy("value").agg(
            F.greatest(F.max("known"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
    return contexts.where(F.col("confidence") >= CONFIDENT).select("before")


def personal_data(documents: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``base`` (spans found by pattern) and ``spans`` (those and the others).

    Spans are structs with start, kind (a place in KINDS), end, value and before, sorted by start and kind; places are
    code points, the end exclusive. A null text has none. Rows that are equal in doc_id and text give equal rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.xxhash64("text").alias("version"), F.array_sort(F.concat(*known_spans(text).values())).alias("base"),
                             spans(text, "[0-9]", IDENTIFIER, "identifier", lambda value: F.lit(True)).alias("more"))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")
    # An identifier that overlaps data found by pattern is a part of it. Spans are compared with the nearest on each side.
    of_text = Window.partitionBy("row").orderBy("span.start", "span.kind")
    known = F.col("span.kind") != KINDS.index("identifier")
    last_end = F.max(F.when(known, F.col("span.end"))).over(of_text.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(F.when(known, F.col("span.start")), 1).over(of_text)
    placed = (found.where(F.size("more") > 0).select("row", F.explode(F.concat("base", "more")).alias("span"))
              .select("row", "span", known.alias("known"), last_end.alias("last_end"), next_start.alias("next_start"))
              .where("known or (coalesce(last_end, 0) <= span.start and coalesce(next_start, span.end) >= span.end)"))
    alone = found.where(F.size("more") == 0).select("row", F.explode("base").alias("span"), F.lit(True).alias("known"))
    seen = stored(placed.select("row", "span", "known").union(alone).select("*", "span.before", "span.value").where("before != ''"), "seen")
    extra = seen.where("not known").join(confident_contexts(seen), "before").groupBy("row").agg(F.collect_set("span").alias("extra"))
    return found.join(extra, "row", "left").select(
        "doc_id", "version", "base", F.array_sort(F.concat("base", F.coalesce("extra", F.array().cast(SPANS)))).alias("spans"))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    kinds = F.array(*map(F.lit, KINDS))
    # A place is looked for from the start of its string, so each part of the spans gets the piece of text it lies in.
    state = "struct<at:int,out:string>"
    cut = lambda whole, start, end: F.substring(whole, start + 1, F.greatest(end - start, F.lit(0)))

    def part_step(before: Column, part: Column) -> Column:
        def step(so_far: Column, span: Column) -> Column:
            gap = cut(so_far["piece"], so_far["at"] - so_far["from"], span["start"] - so_far["from"])
            out = F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit("["), F.get(kinds, span["kind"]), F.lit("]")))
            return F.struct(so_far["from"].alias("from"), so_far["piece"].alias("piece"), F.greatest(so_far["at"], span["end"]).alias("at"),
                            out.otherwise(so_far["out"]).alias("out")).cast(f"struct<from:int,piece:string,{state[7:]}")

        begin = F.struct(before["at"].alias("from"), cut(text, before["at"], F.element_at(part, -1)["start"]).alias("piece"),
                         before["at"].alias("at"), F.lit("").alias("out")).cast(f"struct<from:int,piece:string,{state[7:]}")
        return F.aggregate(part, begin, step, lambda x: F.struct(x["at"].alias("at"), x["out"].alias("out")).cast(state))

    parts = in_parts(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(state), part_step)
    rest = F.transform(F.slice(parts, -1, 1), lambda last: F.substring(text, last["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.array_join(F.concat(F.transform(parts, lambda part: part["out"]), rest), "")).otherwise(text)
