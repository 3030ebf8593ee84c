"""Personal data in texts: fixed patterns, and identifiers found by the words before them.

Everything runs as Spark SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# What each kind looks like. Possessive quantifiers, look-behinds and the least length of a
# card number only spare the engine starts that cannot be accepted.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Other numbers of 7 digits and more, and addresses with a spelled-out at sign.
CANDIDATE = (
    r"(?<![0-9A-Za-z@+(.])(?:\(?[0-9][0-9\x20()./-]{4,40}[0-9]"
    r"|[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9.-]{1,200})(?![0-9A-Za-z@])"
)
_FOUND = "array<struct<start:int,stop:int,found:string,before:string>>"

_RUN = 64


def _matches(text: Column, pattern: str) -> Column:
    """Each match of a pattern with its code-point span and up to 60 characters before it."""
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.split(text, pattern, -1).alias("gap"),
    )

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        stop = start + F.length(item["found"])
        match = F.struct(
            start.alias("start"),
            stop.alias("stop"),
            item["found"].alias("found"),
            F.right(item["gap"], F.lit(60)).alias("before"),
        )
        return F.struct(stop.alias("at"), F.concat(state["all"], F.array(match)).alias("all"))

    # Each step of an aggregation copies its array, so long lists are built in short runs.
    # The text after the last match comes with no match.
    pieces = F.filter(pieces, lambda item: item["found"].isNotNull())
    in_runs = lambda all_pieces: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_pieces) / _RUN).cast("int")),
        lambda k: F.slice(all_pieces, k * _RUN + 1, _RUN),
    )
    # As a lambda's argument the matches are found once, not once for each run.
    runs = F.transform(F.array(pieces), in_runs)[0]
    state = f"struct<at:int,all:{_FOUND}>"

    def add_run(states: Column, run: Column) -> Column:
        begin = F.struct(F.element_at(states, -1)["at"].alias("at"), F.array().cast(_FOUND).alias("all"))
        return F.concat(states, F.array(F.aggregate(run, begin.cast(state), add)))

    first = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("all")).cast(state))
    return F.aggregate(runs, first, add_run, lambda states: F.flatten(F.transform(states, lambda s: s["all"])))


def _accepted(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False))
        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """The accepted matches of every kind, by start and then by the order of ``KINDS``."""

    def of(rank: int, kind: str) -> Column:
        sign = {"email": "@", "phone": "+"}.get(kind)
        present = text.contains(sign) if sign else text.rlike("[0-9]{2}|[0-9][^0-9][0-9]")
        accepted = F.filter(_matches(text, PATTERNS[kind]), lambda m: _accepted(kind, m["found"]))
        spans = F.transform(
            accepted,
            lambda m: F.struct(
                m["start"], F.lit(rank).alias("rank"), m["stop"], F.lit(kind).alias("kind"),
                m["found"], m["before"],
            ),
        )
        return F.when(present, spans).otherwise(F.array())

    return F.array_sort(F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS))))


def _contexts(before: Column) -> Column:
    """The last word before an identifier, and the last two, in lower case."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda word: word != "")
    last = lambda n: F.array_join(F.slice(words, -n, n), " ")
    return F.when(F.size(words) > 1, F.array(last(1), last(2))).when(
        F.size(words) > 0, F.array(last(1))
    ).otherwise(F.array())


def _shape(found: Column) -> Column:
    return F.when(found.rlike("[A-Za-z@]"), "address").otherwise("number")


def _value(found: Column) -> Column:
    """An identifier without its way of writing."""
    address = F.regexp_replace(F.lower(found), r"\x20?[\[(]at[\])]\x20?", "@")
    return F.when(found.rlike("[A-Za-z@]"), address).otherwise(F.regexp_replace(found, "[^0-9]", ""))


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: the id, a hash of the text, the base spans and other possible identifiers."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("text_key"), "text", base_spans(F.col("text")).alias("spans")
    )
    apart = lambda m: ~F.exists(
        F.col("spans"), lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"])
    )
    long_enough = lambda m: m["found"].rlike("[A-Za-z]") | F.length(
        F.regexp_replace(m["found"], "[^0-9]", "")
    ).between(7, 19)
    others = F.filter(_matches(F.col("text"), CANDIDATE), lambda m: long_enough(m) & apart(m))
    present = F.col("text").rlike(r"[0-9]{2}|[0-9][^0-9][0-9]|[\[(](?:at|AT)[\])]")
    return rows.withColumn("others", F.when(present, others).otherwise(F.array())).drop("text")


def confident_patterns(
    scanned: DataFrame, min_confidence: float, min_instances: int, rounds: int
) -> DataFrame:
    """``(context, shape, kind)`` of the contexts that announce one kind of identifier.

    A graph links contexts to the distinct identifiers that follow them. Identifiers of the
    base patterns are certain at first. A context's confidence for a kind is the mean
    certainty of its identifiers of one shape, counting one more that is none; an unseen
    identifier is as certain as its best context. This is repeated ``rounds`` times.
    """
    mention = lambda m, kind: F.struct(
        _contexts(m["before"]).alias("contexts"), _shape(m["found"]).alias("shape"),
        _value(m["found"]).alias("value"), kind.alias("kind"),
    )
    none = F.lit(None).cast("string")
    seen = F.concat(
        F.transform("spans", lambda m: mention(m, m["kind"])),
        F.transform("others", lambda m: mention(m, none)),
    )
    links = stored(
        scanned.select(F.explode(seen).alias("m"))
        .select(F.explode("m.contexts").alias("context"), "m.shape", "m.value", "m.kind")
        .distinct(),
        "identifier-links",
    )
    totals = links.groupBy("context", "shape").agg(F.count_distinct("value").alias("all"))
    certain = links.where("kind is not null").select("context", "shape", "value", "kind")
    certain = certain.withColumn("certainty", F.lit(1.0))
    guessed = certain.limit(0)
    for _ in range(rounds):
        patterns = stored(
            certain.union(guessed)
            .groupBy("context", "shape", "kind")
            .agg(F.sum("certainty").alias("sum"), F.count(F.lit(1)).alias("instances"))
            .join(totals, ["context", "shape"])
            .withColumn("confidence", F.col("sum") / (F.col("all") + 1))
            .where((F.col("confidence") >= min_confidence) & (F.col("instances") >= min_instances))
            .select("context", "shape", "kind", "confidence"),
            "identifier-patterns",
        )
        values = (
            links.where("kind is null").drop("kind").join(patterns, ["context", "shape"])
            .groupBy("shape", "value", "kind").agg(F.max("confidence").alias("certainty"))
        )
        guessed = (
            links.where("kind is null").drop("kind").join(values, ["shape", "value"])
            .select("context", "shape", "value", "kind", "certainty")
        )
    return patterns


def discovered_spans(scanned: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(text_key, found)``: the spans of unseen identifiers, for the texts that have some."""
    others = scanned.where(F.size("others") > 0).select("text_key", F.explode("others").alias("m"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    best = F.max_by(F.struct(rank.alias("rank"), "kind"), F.struct("confidence", -rank))
    return (
        others.select(
            "text_key", F.col("m.start").alias("start"), F.col("m.stop").alias("stop"),
            _shape(F.col("m.found")).alias("shape"),
            F.explode(_contexts(F.col("m.before"))).alias("context"),
        )
        .join(patterns, ["context", "shape"])
        .groupBy("text_key", "start", "stop")
        .agg(best.alias("best"))
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "best.rank", "stop", "best.kind")).alias("found"))
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_confidence: float = 0.8,
    min_instances: int = 5,
    rounds: int = 3,
) -> DataFrame:
    """``(id, text_key, base, spans)`` for every row of ``docs``.

    ``base`` holds the matches of the four fixed patterns and ``spans`` these and the
    discovered ones: arrays of ``(start, rank, stop, kind)`` in code points, the end
    exclusive, by start and kind. Contexts that announce identifiers of one kind with
    ``min_confidence``, in at least ``min_instances`` different cases, mark others that the
    patterns miss. Null and empty texts have no spans; repeated rows give repeated
    results; other columns are not read. ``text_key`` is a hash of the text.
    """
    scanned = stored(scan(docs, id_col, text_col), "scanned-texts")
    patterns = confident_patterns(scanned, min_confidence, min_instances, rounds)
    found = discovered_spans(scanned, patterns)
    base = F.transform("spans", lambda s: F.struct(s["start"], s["rank"], s["stop"], s["kind"]))
    return (
        scanned.select("id", "text_key", base.alias("base"))
        .join(found, "text_key", "left")
        .select(
            F.col("id").alias(id_col), "text_key", "base",
            F.array_sort(F.concat("base", F.coalesce("found", F.array()))).alias("spans"),
        )
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are one."""

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= state["at"], out).otherwise(state["out"]).alias("out"),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            spans,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            cut,
            lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
        )
    )


def redact_texts(docs: DataFrame, text_col: str = "text", **settings: float) -> DataFrame:
    """``docs`` with the personal data in its texts replaced by the kind, as in ``[EMAIL]``.

    ``settings`` are those of ``find_personal_data``. All rows and columns stay; a null text
    stays null. The fixed patterns are applied again in place, which is cheaper than moving
    the texts to their spans; the few texts with discovered identifiers are joined in.
    """
    settings = {"min_confidence": 0.8, "min_instances": 5, "rounds": 3} | settings
    scanned = stored(scan(docs.select(F.lit(None).cast("long").alias("none"), F.col(text_col).alias("text")), "none", "text"), "scanned-texts")
    found = stored(discovered_spans(scanned, confident_patterns(scanned, **settings)), "discovered-spans")
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc").getField(text_col)
    base = F.transform(base_spans(text), lambda s: F.struct(s["start"], s["rank"], s["stop"], s["kind"]))
    masked = F.when(text.isNotNull(), redacted(text, F.col("spans")))
    return (
        rows.join(found, F.xxhash64(text) == F.col("text_key"), "left")
        .withColumn("spans", F.array_sort(F.concat(base, F.coalesce("found", F.array()))))
        .select(*(masked.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns))
    )
