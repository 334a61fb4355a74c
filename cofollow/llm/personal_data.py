"""Personal data in texts: validated patterns, and spans that boosted trees accept.

Four strict patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers. Looser
generators propose further spans of each kind, such as ``name (at) host.org`` or a phone number
without its plus sign. Gradient-boosted trees judge these by their format and context. They learn
from strict spans of all texts written in looser ways, against numbers known to be something else: order
numbers, dates, versions and numbers that fail a check. Proposals of which neither is known teach
nothing. A threshold set on a quarter of the examples, from which the trees do not learn, decides. All steps are column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, saved, start_run

# A match starts where the last one ended or where no longer match could start; possessive
# repeats never step back. Both keep the time linear and leave the matches as they are.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20?[(\[{](?i:at)[)\]}]\x20?|\x20@\x20)"
_DOT = r"(?:\x20?[(\[{](?:\.|(?i:dot))[)\]}]\x20?|\x20(?i:dot)\x20)"
_HOST = "[A-Za-z0-9-]++"
PROPOSALS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++(?:{_AT}{_HOST}(?:(?:\.|{_DOT}){_HOST})++|(?:\x20(?i:at)\x20|@){_HOST}(?:{_DOT}{_HOST})++)",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}(?:[\x20._/-]{0,3}[0-9]{4}){3}|3[47][0-9]{2}[\x20._/-]{0,3}[0-9]{6}[\x20._/-]{0,3}[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.+])\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,18}+(?![0-9A-Za-z])",
}
# What a text must hold for a pattern to match at all; other texts are not searched.
_NEEDED = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][\\x20-]?[0-9]"}
_NEEDED_LOOSE = {"email": rf"{_AT}|{_DOT}", "ip": rf"[0-9]{_DOT}[0-9]", "card": "[0-9]{4}", "phone": "[0-9]"}
_NUMBERED = r"(?i)\b(no|nr|id|number|order|invoice|version|v|isbn)\W*$"
_DATE = r"^\(?(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 24

# Share of accepted proposals that must be right.
PRECISION = 0.98

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _with_matches(df: DataFrame, patterns: dict[str, str], needed: dict[str, str], out: str) -> DataFrame:
    """Add ``out``: all matches of the patterns in ``text``, with their code-point offsets.

    Offsets are summed from the lengths of the matches and of the texts between them.
    """
    added = []
    for kind, pattern in patterns.items():
        gaps, values = f"{out}_{kind}_gaps", f"{out}_{kind}_values"
        searched = f"{out}_{kind}_text"
        added += [gaps, values, searched]
        df = df.withColumn(searched, F.when(F.col("text").rlike(needed[kind]), F.col("text")).otherwise(""))
        df = df.withColumn(values, F.regexp_extract_all(searched, F.lit(pattern), F.lit(0))).withColumn(
            gaps, F.when(F.size(values) > 0, F.transform(F.split(searched, pattern, -1), F.length))
        )

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda n, x: n + x)

    def placed(kind: str) -> Column:
        gaps, values = f"{out}_{kind}_gaps", f"{out}_{kind}_values"

        def span(value: Column, i: Column) -> Column:
            start = total(F.slice(gaps, 1, i + 1)) + total(F.transform(F.slice(values, 1, i), F.length))
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

        return F.transform(values, span).cast(_SPAN)

    return df.withColumn(out, F.concat(*map(placed, patterns))).drop(*added)


def _valid(span: Column) -> Column:
    return reduce(lambda rest, kind: F.when(span["kind"] == kind, _VALID[kind](span["value"])).otherwise(rest), _VALID, F.lit(False))


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: the strict spans of ``text``, by kind in the order of ``PATTERNS`` and by start."""
    return _with_matches(docs, PATTERNS, _NEEDED, "found").withColumn("base", F.filter("found", _valid)).drop("found")


def _in_range(value: Column) -> Column:
    """Whether the numbers of a loosely written IP address fit in a byte."""
    return ~F.exists(F.array_remove(F.split(value, "[^0-9]+"), ""), lambda x: F.coalesce(x.try_cast("int") > 255, F.lit(True)))


def _features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    """Format and context of a proposed span as numbers."""
    digits = F.length(_digits(value))
    checks = [
        kind == "email", (kind == "ip") & _in_range(value), (kind == "card") & _luhn(_digits(value)),
        value.startswith("("), value.contains("("), value.rlike("[0-9] [0-9]"), value.contains("-"),
        value.contains("."), value.startswith("0"), value.rlike(_DATE), before.rlike("(?i)(tel|phone|fax|mobil|call|mail|contact|write)"),
        before.rlike(r"[0-9]\W*$"), before.rlike(_NUMBERED), after.rlike("^[ ]?[0-9%]"),
    ]
    groups = F.size(F.split(value, "[^0-9]+"))
    return F.array(digits.cast("double"), F.length(value).cast("double"), groups.cast("double"), *(c.cast("double") for c in checks))


def _known_wrong(kind: Column, value: Column, before: Column) -> Column:
    """Whether a proposed span is surely something else."""
    digits = _digits(value)
    return (
        F.when(kind == "email", F.lit(False))
        .when(kind == "ip", ~_in_range(value))
        .when(kind == "card", ~_luhn(digits))
        .otherwise(
            (F.length(digits) > 15) | value.rlike(_DATE) | value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
            | (before.rlike(_NUMBERED) & ~before.rlike(r"(?i)(tel|phone|fax|mobil)\w*\W+\w+\W*$"))
        )
    )


def _context(span: Column) -> tuple[Column, Column]:
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    return F.substring("text", first + 1, span["start"] - first), F.substring("text", span["end"] + 1, F.lit(CONTEXT_CHARS))


def _with_proposals(docs: DataFrame) -> DataFrame:
    """Add ``proposed``: spans of the generators that touch no strict span, with their features."""
    free = F.filter("loose", lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (b["end"] > p["start"])))

    def described(p: Column) -> Column:
        before, after = _context(p)
        return F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"), p["value"].alias("value"),
                        _features(p["kind"], p["value"], before, after).alias("features"), _known_wrong(p["kind"], p["value"], before).alias("wrong"))

    return _with_matches(docs, PROPOSALS, _NEEDED_LOOSE, "loose").withColumn("proposed", F.transform(free, described)).drop("loose")


def _rewritten(span: Column) -> Column:
    """Training examples made from a strict span: looser forms of it, and other numbers with its digits."""
    before, after = _context(span)
    value, digits = span["value"], _digits(span["value"])

    def example(kind: str, text: Column, label: float, lead: Column = before) -> Column:
        return F.struct(_features(F.lit(kind), text, lead, after).alias("features"), F.lit(label).alias("label"), span["start"].alias("start"))

    spelled = F.replace(value, F.lit("@"), F.lit(" (at) "))
    date = F.concat(F.lit("20"), F.substring(digits, 1, 2), F.lit("-0"), F.substring(digits, 3, 1), F.lit("-1"), F.substring(digits, 4, 1))
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]?(?=[(0-9])", "")
    return (
        F.when(span["kind"] == "email", F.array(example("email", spelled, 1.0), example("email", F.replace(spelled, F.lit("."), F.lit(" [dot] ")), 1.0)))
        .when(span["kind"] == "ip", F.array(example("ip", F.replace(value, F.lit("."), F.lit("[.]")), 1.0), example("phone", value, 0.0)))
        .when(span["kind"] == "card", F.array(example("card", F.regexp_replace(digits, "(?<=^(?:[0-9]{4}){1,3})", "."), 1.0), example("phone", value, 0.0)))
        .otherwise(F.array(
            example("phone", F.regexp_replace(value, r"^\+", ""), 1.0), example("phone", local, 1.0),
            example("phone", F.regexp_replace(F.replace(local, F.lit("(")), "[) .-]+", "-"), 1.0), example("phone", F.concat(F.lit("0"), local), 1.0),
            example("phone", digits, 1.0, F.lit("phone ")), example("phone", digits, 0.0), example("phone", digits, 0.0, F.lit("order no. ")),
            example("phone", local, 0.0, F.lit("order no. ")), example("phone", date, 0.0),
        ))
    )


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    below = features[split.featureIndex()] <= float(split.threshold())
    return F.when(below, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def learn_acceptance(docs: DataFrame, folder: str):
    """Train the trees on the known cases of all ``docs``, which have ``base`` and ``proposed``; returns a test of a features column.

    Cases with equal features are counted and learned from as one of that weight, so the training table
    stays small however many documents there are. Without examples of both kinds, or if no threshold
    reaches the wanted precision, the test accepts nothing.
    """
    made = F.flatten(F.transform("base", _rewritten))
    refused = F.transform(F.filter("proposed", lambda p: p["wrong"]), lambda p: F.struct(
        p["features"].alias("features"), F.lit(0.0).alias("label"), p["start"].alias("start")
    ))
    examples = saved(
        docs.select("doc_id", F.explode_outer(F.concat(made, refused)).alias("e")).where("e is not null")
        .select("e.features", "e.label", (F.pmod(F.xxhash64("doc_id", "e.start"), F.lit(4)) == 0).alias("held"))
        .groupBy("features", "label", "held").agg(F.count("*").cast("double").alias("weight")).repartition(4),
        folder, "examples",
    )
    counts = {row.label: row["count"] for row in examples.where("not held").groupBy("label").count().collect()}
    if len(counts) < 2:
        return lambda features: F.lit(False)
    names = [f"f{i}" for i in range(len(examples.select("features").first()[0]))]
    flat = examples.where("not held").select("label", "weight", *(F.col("features")[i].alias(n) for i, n in enumerate(names)))
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight")
    model = trees.fit(VectorAssembler(inputCols=names, outputCol="features").transform(flat))

    def probability(features: Column) -> Column:
        margin = sum(w * _tree(t._call_java("rootNode"), features) for w, t in zip(model.treeWeights, model.trees))
        return 1 / (1 + F.exp(-2 * margin))

    # One row per hundredth.
    levels = examples.where("held").groupBy(F.floor(probability(F.col("features")) * 100).alias("level")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    ).orderBy(F.desc("level")).collect()
    threshold, right, total = None, 0, 0
    for row in levels:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row.level / 100
    return lambda features: F.lit(False) if threshold is None else probability(features) >= threshold


def personal_spans(docs: DataFrame, folder: str) -> DataFrame:
    """Add ``base`` (strict spans) and ``spans`` (those and the accepted proposals) to ``docs``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and has no spans. Spans are
    arrays of ``(kind, start, end, value)``, offsets in code points, end exclusive. Repeated rows
    get equal spans. Columns already named ``base`` or ``spans`` are replaced.

    The texts are searched once: the spans found are written to ``folder``, for training and for the result.
    """
    found = saved(_with_proposals(with_base_spans(docs.withColumn("text", F.coalesce("text", F.lit(""))))), folder, "proposed")
    accepted = learn_acceptance(found, folder)
    taken = F.filter("proposed", lambda p: ~p["wrong"] & accepted(p["features"]))
    plain = F.transform(taken, lambda p: F.struct(p["kind"], p["start"], p["end"], p["value"])).cast(_SPAN)
    return found.withColumn("spans", F.concat("base", plain)).drop("proposed")


def redacted(text: str, spans: str) -> Column:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["last"]
        kept = F.substring(text, done["last"] + 1, s["start"] - done["last"])
        return F.struct(
            F.when(apart, F.concat(done["text"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["text"]).alias("text"),
            F.greatest(done["last"], s["end"]).alias("last"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("last"))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(
        ordered, start, add, lambda done: F.concat(done["text"], F.substring(text, done["last"] + 1, F.length(text)))
    ))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind in the order of ``PATTERNS`` and then by start."""
    order = F.array(*map(F.lit, PATTERNS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")
    )))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the strict spans, and all spans."""
    folder = start_run(spark, "personal-data")
    found = personal_spans(read_table(spark, root, "documents").select("doc_id", "text"), folder)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.array_append(kinds, "end"), kind)) for kind in PATTERNS]
    counts = [(F.size("base") + 1 - left).cast("long").alias(f"n_{kind}") for kind, left in zip(PATTERNS, counts)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
