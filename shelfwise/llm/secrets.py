"""Secrets in texts: known forms by pattern, others by tests for randomness.

Three forms are found by pattern: assignments to names like ``password``,
access keys and long runs of hex digits.  Other keys show no form but look
like chance.  For each long token that mixes letters and digits the encoding
is inferred from its characters, and three tests compare it with uniform
draws from that alphabet: chi-squared of the character counts, runs above and
below the middle, and serial correlation.  A token that passes them could
still be an ordinary name, so it is also compared with a model of names: runs of
letters, digits or signs, with letters as frequent as in ordinary text.  A name
is at least r times likelier as a draw from the alphabet with a chance of 1 / r
at most, which gives a p-value for every encoding and length.  These go through
false-discovery control in bands of length, as short tokens tell
less than long ones.

All of it is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import with_text
from shelfwise.session import materialize

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
SHORTEST_VALUE = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"

# Encodings with the characters that tell them, narrowest first.
ENCODINGS = [
    ("hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("short hex", "^[0-9a-f]{20,23}$", "0123456789abcdef"),  # longer ones are found by pattern
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", "^[A-Za-z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
]
# Shares of the letters a to z in ordinary text, in per mille; rare ones are set higher, as names use them more.
LETTERS = [82, 15, 28, 43, 127, 22, 20, 61, 70, 5, 8, 40, 24, 67, 75, 19, 5, 60, 63, 91, 28, 10, 24, 5, 20, 5]
# Chance that a character of a name is of another class (small, capital, digit, sign) than the one before.
CLASS_CHANGES = 0.2
FALSE_DISCOVERIES = 0.01
# Two-sided 1 % bound of a normal variable, for each of the three tests.
UNUSUAL = 2.576
PLACEHOLDER = "[SECRET]"


def _matches(text: Column, kind: int, pattern: str, value_group: int = 0) -> Column:
    """All matches of a pattern in order, each with the length of the text since the one before."""
    found, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, value_group))
    parts = F.arrays_zip(found.alias("found"), value.alias("value"),
                         F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"))
    rows = F.transform(parts, lambda p: F.struct(
        F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["found"]).alias("size"),
        F.length(p["value"]).alias("value_size"),
        (p["found"] if KINDS[kind] == "random" else F.lit(None).cast("string")).alias("token")))
    return F.when(text.rlike(pattern), F.transform(rows, lambda r, i: r.withField("nth", i)))


def _log_likelihood_as_name(token: Column) -> Column:
    shares = {chr(first + i): n / sum(LETTERS) for first in (65, 97) for i, n in enumerate(LETTERS)}
    shares |= dict.fromkeys("0123456789", 1 / 10) | dict.fromkeys("+/_-", 1 / 4)
    logs = F.array(*[F.lit(math.log(n)) for n in shares.values()])
    characters = F.aggregate(F.split(token, ""), F.lit(0.0), lambda s, c: s + F.coalesce(
        F.get(logs, F.instr(F.lit("".join(shares)), c) - 1), F.lit(0.0)))
    changes = F.length(F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+", "x")) - 1
    return (characters + math.log(1 / 4) + changes * math.log(CLASS_CHANGES / 3)
            + (F.length(token) - 1 - changes) * math.log(1 - CLASS_CHANGES))


def _tested(tokens: DataFrame) -> DataFrame:
    """Adds ``passes`` and ``p_ordinary`` to rows with a ``token``; both NULL where it isn't tested."""
    mixed = F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]")
    alphabet = F.coalesce(*[F.when(F.col("token").rlike(p), F.lit(a)) for _, p, a in ENCODINGS])
    n, k = F.length("token").cast("double"), F.length("_alphabet").cast("double")
    count = lambda c: n - F.length(F.replace(F.col("token"), c, F.lit("")))
    v, half = F.col("_v"), (k + 1) / 2
    pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    total = lambda xs, f: F.aggregate(xs, F.lit(0.0), lambda s, x: s + f(x))
    above = total(v, lambda x: (x > half).cast("double"))
    below, runs = n - above, 1 + total(pairs, lambda p: ((p["a"] > half) != (p["b"] > half)).cast("double"))
    expected = 2 * above * below / n + 1
    spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    serial = total(pairs, lambda p: (p["a"] - half) * (p["b"] - half)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    chi = (k / n * F.col("_squares") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    # The encoding was chosen to fit, so each of them counts as a try.
    log_p = math.log(len(ENCODINGS)) + _log_likelihood_as_name(F.col("token")) + n * F.ln(k)
    p_ordinary = F.when(F.col("_alphabet").isNotNull(), F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(0.0), log_p))))
    usual = (F.abs(F.when(spread > 0, (runs - expected) / spread).otherwise(F.lit(99.0))) < UNUSUAL) \
        & (F.abs(serial) < UNUSUAL) & (F.abs(chi) < UNUSUAL)
    return (tokens.withColumn("_alphabet", F.when(mixed, alphabet))
            .withColumn("_v", F.when(F.col("_alphabet").isNotNull(), F.transform(
                F.split("token", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))))
            .withColumn("_squares", F.aggregate(F.split("_alphabet", ""), F.lit(0.0),
                                                lambda s, c: s + F.pow(count(c), F.lit(2))))
            .withColumn("p_ordinary", p_ordinary).withColumn("passes", usual)
            .drop("_alphabet", "_v", "_squares"))


def discoveries(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """The largest p-value that still counts, per ``band`` of length (Benjamini and Hochberg's rule).

    p-values are counted in steps of a hundredth of their logarithm, so the
    table that is ranked has a bounded number of rows however many tokens
    were tested.
    """
    steps = (tested.groupBy("band", F.floor(F.greatest(F.ln("p_ordinary"), F.lit(-700.0)) * 100).alias("step"))
             .agg(F.count(F.lit(1)).alias("n")))
    band = Window.partitionBy("band")
    return (steps.withColumn("rank", F.sum("n").over(band.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("tested", F.sum("n").over(band))
            .filter(F.exp((F.col("step") + 1) / 100) <= rate * F.col("rank") / F.col("tested"))
            .groupBy("band").agg(F.max("step").alias("last_step")))


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per secret: ``doc_id``, ``kind`` (index in KINDS), ``start`` and ``end`` in code points.

    ``doc_id`` must be unique.  NULL and empty texts have none.  Matches of
    one pattern don't overlap; those of different patterns may, but a token
    found by its randomness never overlaps a match by pattern.
    """
    text = F.col("text")
    found = F.concat(*[F.coalesce(m, F.array().cast(
        "array<struct<kind:int,gap:int,size:int,value_size:int,token:string,nth:int>>")) for m in (
            _matches(text, 0, ASSIGN, 2), _matches(text, 1, ACCESS), _matches(text, 2, HEX), _matches(text, 3, TOKEN))])
    before = Window.partitionBy("doc_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = (documents.select("doc_id", F.explode_outer(found).alias("m")).select("doc_id", "m.*")
            .filter("kind is not null")
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
            .withColumn("start", F.col("end") - F.col("size"))
            .filter((F.col("kind") != 0) | (F.col("value_size") >= SHORTEST_VALUE)))
    tested = _tested(rows.select("doc_id", "kind", "start", "end", "token"))
    kept = materialize(tested.filter("kind < 3 or p_ordinary is not null").select(
        "doc_id", "kind", "start", "end", "p_ordinary", "passes",
        F.floor(F.log2((F.col("end") - F.col("start")).cast("double"))).alias("band")), "secrets")
    limits = discoveries(kept.filter("kind = 3"), rate)  # one row for each power of two at most
    by_start = Window.partitionBy("doc_id").orderBy("start")
    pattern = F.col("kind") < 3
    earlier = F.max(F.when(pattern, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(pattern, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return (kept.join(F.broadcast(limits), "band", "left")
            .filter(pattern | (F.col("passes") & (F.floor(F.ln("p_ordinary") * 100) <= F.col("last_step"))))
            .withColumn("_free", free).filter(pattern | F.col("_free"))
            .select("doc_id", "kind", "start", "end"))


def spans_text(spans: Column) -> Column:
    """Sorted structs of start, kind and end as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secrets_by_document(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id`` and its ``spans`` (start, kind, end; sorted), for documents that have any."""
    return (find_secrets(documents, rate).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))


def redact(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``documents`` with a placeholder in place of each secret; touching ones get one.

    Columns and all other rows stay as they are.
    """
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (find_secrets(documents, rate).withColumn("after", F.coalesce(reach, F.lit(-1)))
              .groupBy("doc_id").agg(F.max("end").alias("_end"), F.sort_array(F.collect_list(
                  F.when(F.col("start") > F.col("after"), F.struct("start", "after")))).alias("_cuts")))
    # The columns are named by their table, as ``documents`` may have some of the same name.
    text = documents["text"]
    kept = F.transform(pieces["_cuts"], lambda c: F.concat(text.substr(
        F.greatest(c["after"], F.lit(0)).cast("int") + 1, (c["start"] - F.greatest(c["after"], F.lit(0))).cast("int")),
        F.lit(PLACEHOLDER)))
    clean = F.concat(F.array_join(kept, ""), text.substr(pieces["_end"].cast("int") + 1, F.length(text)))
    return with_text(documents, pieces, F.when(pieces["_end"].isNull(), text).otherwise(clean))
