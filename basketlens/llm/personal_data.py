"""Find personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Removing them isn't enough if the words around them still tell whose they are.
How much a word reveals is estimated from the corpus: the information that the
word and the entity share (from how often they occur together and apart), as a
part of all the information that the entity carries.  It is 1 for a word that
occurs nowhere else.  Words above one threshold are replaced by something more
general, and those above another one are removed.

Only words near an entity can reveal it, so that counts grow with the text and
not with its square.  A word must also be seen near it in several different
contexts, since copies of a text are no evidence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.work import WorkTables

# A match starts where such characters start, or where the last match ended;
# saying so spares a search from each character of a long run.
_NAME = "[A-Za-z0-9._%+-]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Forms of personal data, in the order in which spans at one place are listed.
FORMS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_WORD = r"[\p{L}\p{N}]++"

#: Characters before and after an entity in which words may reveal it.
REACH = 80
#: Different contexts in which a word must occur with an entity.
CONTEXTS = 3
#: Parts of an entity's information from which a word is generalised, and removed.
GENERALISED, REMOVED = 0.9, 0.97

_MATCH = "array<struct<kind: string, place: int, before: int, value: string, left: string, right: string>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern with the number of characters since the last one, and
    the text on both sides."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    rows = F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), F.slice(gaps, F.lit(2), F.size(values)).alias("next"))
    listed = F.transform(rows, lambda row, place: F.struct(
        F.lit(kind).alias("kind"), place.alias("place"), F.char_length(row["gap"]).alias("before"), row["value"].alias("value"),
        F.right(row["gap"], F.lit(REACH)).alias("left"), F.left(row["next"], F.lit(REACH)).alias("right"),
    ))
    return F.when(F.regexp_like(text, F.lit(pattern)), listed).otherwise(F.array().cast(_MATCH))


def _placed(matches: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` of each match, in characters."""
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.char_length("value")).over(so_far)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value"))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its form promises."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(kind == "ip", F.regexp_like(value, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$")))
        .when(kind == "card", F.when(size.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", size.between(10, 15))
        .otherwise(True)
    )


def _uses(texts: DataFrame) -> DataFrame:
    """``term`` and ``uses``: in how many texts each word occurs.

    All words are counted, which costs the same however many of them stand near
    an entity; tasks add up their own texts first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    return texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))


def _revealing(work: WorkTables, entities: DataFrame, texts: DataFrame) -> DataFrame:
    """``row``, ``term`` and ``revealed``: words near an entity that reveal it."""
    # words that the edge of the context may have cut are left out
    left = F.regexp_replace("left", rf"^{_WORD}", "")
    right = F.regexp_replace("right", rf"{_WORD}$", "")
    context = F.concat_ws(" ", F.when(F.char_length("left") < REACH, F.col("left")).otherwise(left), F.when(F.char_length("right") < REACH, F.col("right")).otherwise(right))
    terms = F.array_distinct(F.regexp_extract_all(F.lower(context), F.lit(_WORD), F.lit(0)))
    near = entities.select("row", "entity", F.xxhash64("left", "right").alias("context"), F.explode(terms).alias("term"))
    near = work.store(near.groupBy("row", "entity", "term").agg(F.min("context").alias("context")), "terms-near-entities")
    together = near.groupBy("entity", "term").agg(F.count("*").alias("together"), F.approx_count_distinct("context", 0.02).alias("contexts"))
    together = work.store(together.filter(F.col("contexts") >= CONTEXTS), "candidates")

    seen = entities.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("seen"))
    known = together.join(_uses(texts), "term").join(seen, "entity")
    total = F.lit(texts.count())
    shared = F.log(total * F.col("together") / (F.col("seen") * F.col("uses")))
    revealed = F.try_divide(shared, F.log(total / F.col("seen"))).alias("revealed")
    revealing = known.select("entity", "term", revealed).filter(F.col("revealed") >= GENERALISED)
    return near.join(revealing, ["entity", "term"]).groupBy("row", "term").agg(F.max("revealed").alias("revealed"))


def _sanitised(text: Column, removed: Column, generalised: Column) -> Column:
    """The text with a label in place of personal data, and of words to generalise."""
    forms = [FORMS[kind] for kind in ("email", "phone", "ip", "card")]
    every = "|".join([*forms, _WORD])

    def instead(value: Column) -> Column:
        label = reduce(
            lambda found, kind: found.when(F.regexp_like(value, F.lit(f"^(?:{FORMS[kind]})$")) & _valid(F.lit(kind), value), F.lit(f"[{kind}]")),
            ("phone", "ip", "card"), F.when(F.contains(value, F.lit("@")), F.lit("[email]")),
        )
        word = F.lower(value)
        general = F.when(F.regexp_like(value, F.lit("[0-9]")), "[number]").when(F.regexp_like(value, F.lit(r"^\p{Lu}")), "[name]").otherwise("[word]")
        return label.when(F.array_contains(removed, word), "").when(F.array_contains(generalised, word), general).otherwise(value)

    values = F.transform(F.regexp_extract_all(text, F.lit(every), F.lit(0)), instead)
    return F.array_join(F.zip_with(F.split(text, every, -1), F.array_append(values, F.lit("")), lambda gap, value: F.concat(gap, value)), "")


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sanitised: bool = False) -> DataFrame:
    """Find personal data in each text, and the words that reveal it.

    Returns a row per input row: the id and ``spans``, each with its ``kind`` (one
    of ``FORMS``, or ``term`` for a word that reveals an entity of the same text),
    ``start`` and ``end`` in characters, sorted by start and kind.  With
    ``sanitised``, there is also a column of that name: the text with personal
    data replaced by its kind in brackets, and words generalised or removed.

    Null texts count as empty and have no spans.  Rows are judged one by one, so
    ids may be null or repeat.  Texts without personal data are left as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text.alias("text"))
    found = F.concat(*[_matches(F.col("text"), kind, pattern) for kind, pattern in FORMS.items()])
    with WorkTables(docs.sparkSession) as work:
        listed = named.withColumn("found", found)
        if not sanitised:
            listed = listed.withColumn("text", F.when(F.size("found") > 0, F.col("text")))
        rows = work.store(listed, "texts")
        matches = _placed(rows.select("row", F.inline("found")))
        entities = matches.filter(_valid(F.col("kind"), F.col("value"))).withColumn("entity", F.xxhash64("kind", F.lower("value")))
        entities = work.store(entities, "entities")
        revealing = work.store(_revealing(work, entities, named.select("text")), "revealing")

        texts = rows.filter(F.size("found") > 0).join(revealing.select("row").distinct(), "row", "left_semi")
        words = _placed(texts.select("row", F.inline(_matches(F.col("text"), TERM, _WORD)))).withColumn("term", F.lower("value"))
        terms = words.join(revealing, ["row", "term"])
        # a word inside personal data is covered already
        inside = (terms["row"] == entities["row"]) & (terms["start"] < entities["end"]) & (terms["end"] > entities["start"])
        terms = terms.join(entities, inside, "left_anti")

        order = F.array_position(F.array(*map(F.lit, [*FORMS, TERM])), F.col("kind")).alias("order")
        span = F.struct("start", order, "end", "kind")
        spans = entities.select("row", "kind", "start", "end").union(terms.select("row", "kind", "start", "end"))
        spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
        spans = spans.select("row", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
        none = F.array().cast(spans.schema["spans"].dataType)
        some, others = rows.filter(F.size("found") > 0).drop("found"), rows.filter(F.size("found") == 0).drop("found")
        some = some.join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))
        if sanitised:
            drop = F.col("revealed") >= REMOVED
            actions = revealing.groupBy("row").agg(F.collect_list(F.when(drop, F.col("term"))).alias("removed"), F.collect_list(F.when(~drop, F.col("term"))).alias("general"))
            empty = F.array().cast("array<string>")
            lists = [F.coalesce(name, empty) for name in ("removed", "general")]
            some = some.join(actions, "row", "left").withColumn("sanitised", _sanitised(F.col("text"), *lists))
            others = others.withColumn("sanitised", F.col("text"))
        kept = [F.col("id").alias(id_column), "spans", *["sanitised"] * sanitised]
        return work.keep(some.select(*kept).union(others.withColumn("spans", none).select(*kept)))
