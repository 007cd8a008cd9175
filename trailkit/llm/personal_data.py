"""Personal data in texts: fixed shapes, widened by patterns learned around them.

Emails, IP addresses, card and phone numbers of a checked shape are the base.
They seed a search for the same kinds in looser shapes: the words around known
items become patterns, patterns and items form a graph, and Spark scores both
sides in turn. A pattern is trusted as far as it stands beside known items and not
beside anything else, such as ordinary words; an unknown item as far as trusted
patterns stand beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import ascii_lower, broadcast_if_small, stored


@dataclass(frozen=True)
class Kind:
    """``base`` finds items of the checked shape, ``loose`` possible others of the same kind."""

    name: str
    base: str
    loose: str


# Runs are matched possessively where nothing that follows could use a shorter one, and start at
# the run's first character or right after the last match, so that long runs take linear time.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[\w-]{1,64}(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[\w-]{2,64}",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"(?<![\w+.-])[0-9]{4}(?:[ .*-]{1,2}[0-9Xx*]{4}){3}(?![\w-])"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"(?<![\w+.-])\(?[0-9]{2,5}[) ./-]{1,2}[0-9]{2,5}(?:[ ./-]?[0-9]{2,5}){0,3}(?![\w-])"),
]
CONTEXT_CHARS = 60
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
ROUNDS = 3
#: A trusted pattern stands before at least this many different known items.
MIN_SUPPORT = 20
MIN_CONFIDENCE = 0.9


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn test."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: Column, item: Column) -> Column:
    """The checks on a base match; one that fails is dropped."""
    digits = F.regexp_replace(item, "[^0-9]", "")
    short = F.forall(F.split(item, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    return (
        F.when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "ip", short)
        .otherwise(True)
    )


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All matches in order, each with the length of the text before it and the characters at that text's ends.

    The text after the last match follows as an entry without an item.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(
        between,
        found,
        lambda gap, item: F.struct(
            F.char_length(gap).alias("gap"),
            F.substring(gap, 1, CONTEXT_CHARS).alias("head"),
            F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            item.alias("item"),
        ),
    )
    return F.when(possible, F.filter(pairs, lambda p, i: p.item.isNotNull() | (i > 0)))


def _items(rows: DataFrame, column: str) -> DataFrame:
    """One row per match: ``row, kind, start, end, item, before, after``, positions in characters."""
    each = rows.select("row", F.explode(column).alias("kind", "found")).select(
        "row", "kind", F.posexplode("found").alias("pos", "m")
    )
    order = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("m.gap") + F.char_length("m.item")).over(order)
    return each.select(
        "row",
        "kind",
        (end - F.char_length("m.item")).alias("start"),
        end.alias("end"),
        "m.item",
        "m.before",
        F.lead("m.head").over(order).alias("after"),
    ).where("item is not null")


def _apart_from(others: DataFrame, known: DataFrame) -> DataFrame:
    """``others`` without those that overlap a known span of their document."""
    both = known.select("*", F.lit(0).alias("new")).unionByName(others.select("*", F.lit(1).alias("new")))
    order = Window.partitionBy("row").orderBy("start", "new", "end")
    is_known = F.col("new") == 0
    before = F.max(F.when(is_known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_known = F.min(F.when(is_known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    both = both.withColumns({"before_end": F.coalesce(before, F.lit(0)), "next_known": next_known})
    free = (F.col("start") >= F.col("before_end")) & (F.coalesce("next_known", F.col("end")) >= F.col("end"))
    return both.where(~is_known & free).drop("new", "before_end", "next_known")


def _best_apart(found: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of items that do not overlap: the best score first, then the longest."""
    order = Window.partitionBy("row").orderBy("start", "end", "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", (F.col("start") >= F.coalesce(reached, F.lit(0))).cast("int"))
    found = found.withColumn("cluster", F.sum("new").over(order))
    item = F.struct((-F.col("score")).alias("rank"), (F.col("start") - F.col("end")).alias("size"), "start", "end", "kind")
    ranked = found.groupBy("row", "cluster").agg(F.array_sort(F.collect_list(item)).alias("ranked"))

    def add(chosen: Column, x: Column) -> Column:
        clash = F.exists(chosen, lambda c: (c.start < x.end) & (x.start < c.end))
        return F.when(clash, chosen).otherwise(F.concat(chosen, F.array(x)))

    chosen = F.aggregate("ranked", F.filter("ranked", lambda x: F.lit(False)), add)
    return ranked.select("row", F.explode(chosen).alias("x")).select("row", "x.kind", "x.start", "x.end")


def _split(text: Column) -> Column:
    return F.split(ascii_lower(text), BETWEEN_WORDS)


def _phrases(words: DataFrame) -> DataFrame:
    """Every word of the array ``words`` and every two in a row, as ``phrase``; other columns stay."""
    others = [c for c in words.columns if c != "words"]
    shifted = F.concat(F.array(F.lit("")), "words")
    each = words.select(*others, F.explode(F.arrays_zip(F.col("words").alias("word"), shifted.alias("previous"))).alias("w"))
    return each.select(*others, F.explode(F.array("w.word", F.concat("w.previous", F.lit(" "), "w.word"))).alias("phrase"))


def _places(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, places``: how often each of the phrases, one or two words long, stands in the texts."""
    # Behind an explode of one row, each text is split once.
    words = texts.select(F.explode(F.array(_split(F.col("text")))).alias("words"))
    return _phrases(words).join(broadcast_if_small(phrases), "phrase").groupBy("phrase").agg(F.count(F.lit(1)).alias("places"))


def _places_before(known: DataFrame) -> DataFrame:
    """``phrase, seen``: places of each phrase in the texts just before known items of one kind.

    These texts do not overlap, so no phrase has fewer places in all. Words that may be cut off are left out.
    """
    words = _split(F.col("before"))
    inner = known.select("kind", F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))).alias("words"))
    seen = _phrases(inner).groupBy("kind", "phrase").agg(F.count(F.lit(1)).alias("seen"))
    return seen.groupBy("phrase").agg(F.max("seen").alias("seen"))


def learned_items(
    known: DataFrame,
    unknown: DataFrame,
    texts: DataFrame,
    rounds: int = ROUNDS,
    support: int = MIN_SUPPORT,
    confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """The rows of ``unknown`` that learned patterns confirm, with their ``score``.

    A pattern is the last word, or the last two, before an item of one kind, or
    the two after it. Its confidence is the mean score over the places in ``texts``
    where it stands beside a confirmed item, known ones scoring 1, or beside anything
    that is no possible item of the kind, scoring 0. Items not confirmed so far count
    neither way, but for full card numbers that fail their check. An unknown item
    scores as its best pattern with enough confirmed items. Each round lets
    confirmed items support patterns.
    """
    before, after = (F.filter(_split(F.col(side)), lambda w: w != "") for side in ("before", "after"))
    # An underscore, which is in no word, marks the item's place.
    patterns = F.array_compact(
        F.array(
            *(F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" _"))) for n in (1, 2)),
            F.when(F.size(after) >= 2, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, 2), " "))),
        )
    )
    phrase = F.btrim("pattern", F.lit("_ ")).alias("phrase")

    def edges(items: DataFrame, score: float) -> DataFrame:
        return items.select("kind", "item", F.explode(patterns).alias("pattern"), F.lit(score).alias("seed"))

    graph = edges(known, 1.0).unionByName(edges(unknown, 0.0)).groupBy("kind", "item", "pattern")
    graph = stored(graph.agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")), "pattern-graph")
    failed = (F.col("kind") == "card") & ~F.col("item").rlike("[Xx*]") & ~_valid(F.col("kind"), F.col("item"))
    possible = graph.groupBy("kind", "pattern").agg(
        F.sum("n").alias("n"), F.sum(F.when(failed, 0).otherwise(F.col("n"))).alias("possible"), F.count(F.lit(1)).alias("items")
    )
    possible = possible.where(F.col("items") >= support).select("*", phrase)
    # Most patterns stand beside too much else even near known items, and need no count over all texts.
    seen = F.greatest(F.coalesce("seen", F.lit(0)) - F.col("possible"), F.lit(0))
    possible = possible.join(_places_before(known), "phrase", "left").where(F.col("n") >= confidence * (F.col("n") + seen))
    possible = stored(possible.drop("seen"), "possible-patterns")
    places = _places(texts, stored(possible.select("phrase").distinct(), "wanted-phrases"))
    others = F.greatest(F.coalesce("places", F.lit(0)) - F.col("possible"), F.lit(0)).alias("others")
    others = stored(possible.join(places, "phrase", "left").select("kind", "pattern", others), "weighed-patterns")
    graph = stored(graph.join(others, ["kind", "pattern"]), "weighed-graph")

    scores = graph.groupBy("kind", "item").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        trusted = (
            graph.join(scores.where(F.col("score") >= confidence), ["kind", "item"])
            .groupBy("kind", "pattern", "others")
            .agg(F.sum(F.col("n") * F.col("score")).alias("sum"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("support"))
            .select("kind", "pattern", "support", (F.col("sum") / (F.col("n") + F.col("others"))).alias("confidence"))
            .where((F.col("support") >= support) & (F.col("confidence") >= confidence))
        )
        trusted = stored(trusted, "trusted-patterns")
        scores = (
            graph.join(trusted, ["kind", "pattern"], "left")
            .groupBy("kind", "item")
            .agg(F.greatest(F.max("seed"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
        )
    unknown = unknown.select("*", F.explode(patterns).alias("pattern"))
    found = unknown.join(trusted.select("kind", "pattern", "confidence"), ["kind", "pattern"])
    return found.groupBy("row", "kind", "start", "end", "item").agg(F.max("confidence").alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its spans of personal data.

    Returns ``id_col, base, spans``: arrays of ``(start, kind_no, kind, end)`` in
    order of start, then of ``KINDS``; ``base`` has those of checked shape alone.
    Positions count characters, the end excluded. Null texts have none; repeated
    and null ids keep their own rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digit = text.rlike("[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": F.contains(text, F.lit("+"))}

    def by_kind(patterns: dict[str, Column]) -> Column:
        return F.create_map(*(x for name, found in patterns.items() for x in (F.lit(name), found)))

    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            by_kind({k.name: _matches(text, k.base, possible[k.name]) for k in KINDS}).alias("base"),
            by_kind(
                {k.name: _matches(text, k.loose, digit if k.name != "email" else text.rlike("(?i)[(\\[]at[)\\]]")) for k in KINDS}
            ).alias("loose"),
        ),
        "text-matches",
    )
    base = stored(_items(rows, "base").where(_valid(F.col("kind"), F.col("item"))), "known-items")
    # A number can have the shape of several kinds; only its context tells which one it is.
    more = learned_items(base, stored(_apart_from(_items(rows, "loose"), base), "possible-items"), docs.select(text.alias("text")))
    more = _best_apart(more)

    number = F.array_position(F.array(*(F.lit(k.name) for k in KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", number.alias("kind_no"), "kind", "end")
    spans = base.select("row", span.alias("span"), F.lit(True).alias("is_base")).unionByName(
        more.select("row", span.alias("span"), F.lit(False).alias("is_base"))
    )
    spans = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_base"), F.col("span")))).alias("base"),
        F.array_sort(F.collect_list("span")).alias("spans"),
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", F.col("id").alias(id_col)).join(spans, "row", "left").select(
        id_col, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")
    )


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
