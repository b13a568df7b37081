"""Search for secrets in texts.

Fixed patterns find assigned credentials, cloud access keys and long hexadecimal
values. Other random-looking strings are found by their Shannon entropy: a window
slides over each candidate string, and the counts of its characters and the sum the
entropy needs are updated by the one character that enters and the one that leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import read_table

# What each kind of secret looks like, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
EVERY = LETTERS + LETTERS.upper() + DIGITS + "+/_-"
# Character classes, the first that fits counts: the strings of the class, its characters,
# and the least entropy in bits per character of a window that gives a secret away. At
# least 95 of 100 windows of random characters of the class have that much. The last class
# holds paths and joined words as well, so it asks for more. Hexadecimal digits count in
# lower case.
CLASSES = {
    "hex": (r"^[0-9a-fA-F]+$", DIGITS + "abcdef", 3.0),
    "lower": (r"^[a-z0-9]+$", LETTERS + DIGITS, 3.5),
    "upper": (r"^[A-Z0-9]+$", LETTERS.upper() + DIGITS, 3.5),
    "mixed": (r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+/]+$", EVERY, 3.7),
    "other": (r"", EVERY, 3.9),
}
WINDOW = 20
# A candidate is a whole run of key characters with a digit and a letter among them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_-]{%d,}" % WINDOW)
# Random-looking strings that are no secrets: UUIDs, placeholders, plain sequences.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|placeholder|changeme|dummy",
           r"(?i)0123456789|abcdefghijkl")

SPAN = "array<struct<start:int,kind:int,end:int>>"


def found(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the pattern's matches, leftmost first and not overlapping, in code points.

    The text is split at the matches; the lengths of the gaps and matches add up to
    their positions.
    """
    regex = F.lit(pattern)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, regex, 0).alias("hit"),
                          F.regexp_extract_all(text, regex, group).alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(SPAN)
        kept = F.coalesce(F.length(piece["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.array().cast(SPAN)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
                        step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, regex), spans).otherwise(nothing)


def lowest_sum(value: Column, alphabet: str) -> Column:
    """Least sum of n*log2(n) over the character counts n of any full window of ``value``.

    A window's entropy is log2(WINDOW) - sum / WINDOW.
    """
    def slot(at: Column) -> Column:
        return F.instr(F.lit(alphabet), F.substring(value, at, F.lit(1)))

    moves = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.struct(
        i.alias("i"), slot(i).alias("enters"),
        F.when(i > WINDOW, slot(i - WINDOW)).otherwise(0).alias("leaves")))

    def term(n: Column) -> Column:
        n = F.greatest(n, F.lit(1))
        return n * F.log2(n)

    def step(state: Column, move: Column) -> Column:
        counts, enters, leaves = state["counts"], move["enters"], move["leaves"]
        more, fewer = F.get(counts, enters), F.get(counts, leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            term(more + 1) - term(more)
            + F.when(leaves > 0, term(fewer - 1) - term(fewer)).otherwise(0.0))
        total = state["sum"] + change
        return F.struct(
            F.transform(counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            .alias("counts"),
            total.alias("sum"),
            F.when(move["i"] >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.aggregate(moves, start, step, lambda state: state["least"])


def random_looking(value: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether some window of a string is as irregular as its character class allows."""
    entropy = F.lit(False)
    for name, (pattern, alphabet, bits) in reversed(CLASSES.items()):
        most = (F.log2(F.lit(float(WINDOW))) - bits) * WINDOW
        counted = F.lower(value) if name == "hex" else value
        entropy = F.when(F.regexp_like(value, F.lit(pattern)), lowest_sum(counted, alphabet) <= most) \
            .otherwise(entropy)
    for pattern in allowed:
        entropy = F.when(F.regexp_like(value, F.lit(pattern)), False).otherwise(entropy)
    return entropy


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """doc_id, ``base`` and ``extra`` spans (start, kind, end) of secrets in ``docs`` (doc_id, text).

    Kinds 0 to 2 are the fixed patterns, 3 the strings found by entropy. Those are left
    out where they overlap a span of a fixed pattern. A null text counts as empty and
    has no spans; every row gives one row.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = [found(text, *rule, kind) for kind, rule in enumerate(PATTERNS.values())]
    spans = docs.select("doc_id", text.alias("text"), F.array_sort(F.concat(*fixed)).alias("base"),
                        found(text, CANDIDATE, 0, WINDOW, len(PATTERNS)).alias("candidates"))
    extra = F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & random_looking(
        F.substring(F.col("text"), c["start"] + 1, c["end"] - c["start"]), allowed))
    return spans.select("doc_id", "base", extra.alias("extra"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, "entropy"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spans_of: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans that ``scan`` found."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)]
    return spans_of.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                           written(F.array_sort(F.concat("base", "extra"))).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets found in every document."""
    return document_secrets(scan(read_table(spark, folder, "documents")))
