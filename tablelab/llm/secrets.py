"""Find secrets in texts: known formats, and strings that look random.

Known formats are regular expressions.  Keys of unknown format are found by
two character Markov models, one of random strings and one of ordinary
identifiers, both trained from labelled samples: the log-likelihood ratio of
a string says which of the two more likely wrote it.

All steps are DataFrame functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

# Kind, pattern, the group whose length counts, and its least length.  Looking at one
# character before or after a place first rules out most places cheaply.
KNOWN = (
    (
        "assign",
        r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
UNKNOWN = "random"
MIN_CHARACTERS = 8
# Long lists of spans are worked on in blocks of this size, since each step that adds to a list copies it.
BLOCK = 128
SPANS = "array<struct<start:int,order:int,end:int,kind:string,text:string>>"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# The states of the models; every other character is one more state.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
STATES = len(ALPHABET) + 1

# Word parts of ordinary identifiers, paths and long compound words.
IDENTIFIER_PARTS = (
    "account address article background between buffer button category client column command comment compile "
    "configuration connection container content controller counter customer database default delete description "
    "directory document element enabled environment exception execution extension factory feature filter folder "
    "function gateway handler header history identifier image implementation import index information input "
    "instance integer internal interface invoice language length library listener location manager message method "
    "module network notification number object operation option order package parameter parent password payment "
    "platform position previous product project property provider public query reader record reference register "
    "repository request resource response result return schedule schema search section selection sequence server "
    "service session settings source standard status storage string structure summary support system table template "
    "temporary thread timestamp title transaction transfer update upload username validation value variable version "
    "window wrapper writer freundlich keit geschwindigkeit versicherung gesellschaft entwicklung ungen lichkeit "
    "zusammen arbeit responsabilidad mente caciones internacional desarrollo aciones ement iques ationalisation "
    "gouvernement developpement environnement 2 2024 01 v1 html php utf8 x64"
).split()


def labelled_samples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """``text, is_random``: ``count`` strings of each label, made by rule.

    Identifiers join two to four of ``IDENTIFIER_PARTS`` in the usual styles.
    Random strings are digests, written in hexadecimal or in base 64.
    """
    parts = F.array(*[F.lit(p) for p in IDENTIFIER_PARTS])

    def pick(salt: int) -> Column:
        return F.element_at(parts, (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(IDENTIFIER_PARTS))) + 1).cast("int"))

    words = F.slice(F.array(*[pick(i) for i in range(4)]), F.lit(1), (F.pmod("id", F.lit(3)) + 2).cast("int"))
    style = F.pmod(F.xxhash64("id"), F.lit(6))
    identifier = (
        F.when(style == 0, F.array_join(words, "_"))
        .when(style == 1, F.array_join(words, "-"))
        .when(style == 2, F.array_join(words, "/"))
        .when(style == 3, F.array_join(F.transform(words, F.initcap), ""))
        .when(style == 4, F.upper(F.array_join(words, "_")))
        .otherwise(F.array_join(words, ""))
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = F.when(F.pmod("id", F.lit(4)) == 0, digest).otherwise(F.base64(F.unhex(digest)))
    numbers = spark.range(count)
    return numbers.select(identifier.alias("text"), F.lit(False).alias("is_random")).unionByName(
        numbers.select(random.alias("text"), F.lit(True).alias("is_random"))
    )


def _states(text: Column) -> Column:
    """Number of each character's state, from 0."""
    return F.transform(F.split(text, ""), lambda c: (F.instr(F.lit(ALPHABET), c) + STATES - 1) % STATES)


def transition_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring states.

    ``samples`` has ``text`` and ``is_random``; rows with a null count for
    neither.  Every transition starts with a count of one half.  The result has
    ``STATES`` times ``STATES`` numbers, a model of fixed size.
    """
    steps = samples.where("text is not null and is_random is not null").select("is_random", _states(F.col("text")).alias("s"))
    pairs = steps.select(
        "is_random",
        F.explode(F.zip_with("s", F.slice("s", 2, 1 << 30), lambda a, b: a * STATES + b)).alias("pair"),
    ).where("pair is not null")
    counts = {True: [0.5] * STATES**2, False: [0.5] * STATES**2}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] += row["count"]
    totals = {
        label: [sum(own[i : i + STATES]) for i in range(0, STATES**2, STATES)] for label, own in counts.items()
    }
    return [
        log(counts[True][i] / totals[True][i // STATES]) - log(counts[False][i] / totals[False][i // STATES])
        for i in range(STATES**2)
    ]


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's transitions; above 0 it looks random."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    states = _states(text)
    pairs = F.zip_with(states, F.slice(states, 2, 1 << 30), lambda a, b: a * STATES + b)
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.coalesce(F.get(table, p), F.lit(0.0)))
    return total / F.greatest(F.length(text) - 1, F.lit(1))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, use) -> Column:
    """``use`` of each run of ``BLOCK`` items."""
    return _let(
        items,
        lambda own: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")),
            lambda b: use(F.slice(own, b * BLOCK + 1, F.lit(BLOCK))),
        ),
    )


def _matches(text: Column, order: int, kind: str, pattern: str, keep) -> Column:
    """Spans of all matches, left to right; ``keep`` judges a match by its number and text.

    The text between matches is what splitting at them leaves, which gives the
    places of the matches: first inside each block, then moved by the length of
    the blocks before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, own: F.struct(F.length(gap).alias("gap"), own.alias("own")))
    none = F.array().cast(SPANS)

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + F.length(part["own"])
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part["own"].alias("text")
        )
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def moved(acc: Column, block: Column) -> Column:
        spans = F.transform(
            block["spans"], lambda s: s.withField("start", s["start"] + acc["at"]).withField("end", s["end"] + acc["at"])
        )
        return F.struct((acc["at"] + block["at"]).alias("at"), F.concat(acc["blocks"], F.array(spans)).alias("blocks"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = _blocks(F.filter(sizes, lambda p: p["own"].isNotNull()), lambda block: F.aggregate(block, start, step))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    spans = F.flatten(F.aggregate(placed, first, moved, lambda acc: acc["blocks"]))
    return F.when(F.size(found) > 0, F.filter(spans, keep)).otherwise(none)


def _long_enough(pattern: str, group: int, least: int):
    return lambda span: F.length(F.regexp_extract(span["text"], pattern, group)) >= least


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(
    docs: DataFrame,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_ratio: float = 0.5,
    letters_ratio: float = 1.2,
) -> DataFrame:
    """``id, text, base, added`` of each row: its spans of known formats, and those that only look random.

    A span is ``start, order, end, kind, text`` in code points, the end exclusive;
    both lists are sorted by start and then by kind as in ``KNOWN``.  Matches of one
    kind do not overlap.  A string of 20 or more letters, digits and ``+/_-`` is
    added if its mean log-likelihood ratio reaches ``min_ratio``, it has letters and
    ``MIN_CHARACTERS`` different characters, and no known format covers any of it.
    Without a digit it must reach ``letters_ratio``: nine in ten random strings of 20
    letters do, and one in a thousand of the long names in program sources.

    A null text is empty and has no spans.  Rows with null or repeated ids are
    judged like any other; other columns play no part.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return _with_spans(docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")), weights, min_ratio, letters_ratio)


def _with_spans(rows: DataFrame, weights: list[float], min_ratio: float, letters_ratio: float) -> DataFrame:
    """``rows`` and the spans ``base`` and ``added`` of their column ``text``, which has no null."""
    kept = rows.columns
    for order, (kind, pattern, group, least) in enumerate(KNOWN):
        rows = rows.withColumn(kind, _matches(F.col("text"), order, kind, pattern, _long_enough(pattern, group, least)))
    rows = rows.select(*kept, F.array_sort(F.concat(*[kind for kind, *_ in KNOWN])).alias("base"))

    def reach(block: Column) -> Column:
        return F.struct(
            F.array_min(F.transform(block, lambda b: b["start"])).alias("start"),
            F.array_max(F.transform(block, lambda b: b["end"])).alias("end"),
            block.alias("spans"),
        )

    def meets(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (other["start"] < one["end"])

    def unknown(span: Column, known: Column) -> Column:
        own = span["text"]
        return (
            own.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(own, ""))) >= MIN_CHARACTERS)
            & (likelihood_ratio(own, weights) >= F.when(own.rlike("[0-9]"), min_ratio).otherwise(letters_ratio))
            & ~F.exists(known, lambda k: F.coalesce(meets(k, span), F.lit(False)) & F.exists(k["spans"], lambda b: meets(b, span)))
        )

    added = _let(
        _blocks(F.col("base"), reach),
        lambda known: _matches(F.col("text"), len(KNOWN), UNKNOWN, CANDIDATE, lambda span: unknown(span, known)),
    )
    return rows.withColumn("added", added)


def redact_secrets(
    docs: DataFrame, weights: list[float], text_col: str = "text", length_col: str = "n_chars", mark: str = "[SECRET]",
    min_ratio: float = 0.5, letters_ratio: float = 1.2,
) -> DataFrame:
    """``docs`` with every span of ``find_secrets`` in ``text_col`` replaced by ``mark``.

    Spans that overlap or touch become one mark.  ``length_col`` is set to the new
    length where the text changed, if there is such a column.  All rows and
    columns stay, a null text stays null.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = _with_spans(docs.select(F.struct("*").alias("row"), text.alias("text")), weights, min_ratio, letters_ratio)
    rows = rows.select("row", "text", F.array_sort(F.concat("base", "added")).alias("spans"))

    def step(acc: Column, span: Column, own: Column) -> Column:
        """The text up to ``at`` is done; a span that starts later leaves its text before and a mark."""
        begin = F.greatest(acc["at"], own["begin"])
        more = F.concat(acc["text"], F.substring(own["text"], begin - own["begin"] + 1, span["start"] - begin), F.lit(mark))
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(span["start"] > acc["at"], more).otherwise(acc["text"]).alias("text"),
        )

    def block_step(acc: Column, block: Column) -> Column:
        """Only the part of the text that a block of spans covers is searched for each of them."""
        begin = F.greatest(acc["at"], F.lit(0))
        size = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), begin) - begin
        part = F.struct(begin.alias("begin"), F.substring("text", begin + 1, size).alias("text"))
        start = F.struct(acc["at"].alias("at"), F.lit("").alias("text"))
        done = _let(part, lambda own: F.aggregate(block, start, lambda a, s: step(a, s, own)))
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(acc["parts"], F.array(d["text"])).alias("parts")))

    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(
        _blocks(F.col("spans"), lambda block: block),
        start,
        block_step,
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring("text", acc["at"] + 1, F.length("text"))),
    )
    rows = rows.withColumn("clean", F.when(F.size("spans") > 0, rest))
    row = F.col("row").withField(text_col, F.coalesce("clean", F.col("row")[text_col]))
    if length_col in docs.columns:
        size = F.length("clean").cast(docs.schema[length_col].dataType)
        row = row.withField(length_col, F.coalesce(size, F.col("row")[length_col]))
    return rows.select(row.alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts of the known formats and the places of all."""
    found = find_secrets(read_table(spark, data_dir, "documents"), transition_weights(labelled_samples(spark)))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in KNOWN]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
