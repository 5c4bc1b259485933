"""Secrets in texts: fixed patterns, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8            # characters of an assigned value
LEAST_TOKEN = 20           # letters and digits of a token that is tested
FALSE_DISCOVERIES = 0.001  # accepted share of ordinary words among a text's random tokens

# What written words look like: how often two of their letters are the same, and how often
# neighbours are both vowels or both not.
SAME_LETTER, SAME_SOUND = 0.07, 0.5

# The encodings that a token may be in: letters and digits that fit, the size of the alphabet, and how often
# runs of words, of capitals and of digits take turns in names that are written with the same characters.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.05),
    ("^[A-Z2-7]+$", 32, 0.05),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.05),
    ("", 62, 0.08),
)
TOGETHER = 256  # matches that are placed at a time

_SPANS = "array<struct<start:int,kind:int,end:int,token:string>>"


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Every match of ``pattern`` from left to right, with places in code points.

    The text between the matches gives the places: a match starts after all
    gaps and matches before it.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), item["value"].alias("token"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place_some(state: Column, some: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return _let(F.aggregate(some, begin, place),
                    lambda s: F.struct(s["at"], F.concat(state["done"], F.array(s["spans"])).alias("done")))

    # Every step copies the spans so far, so they are gathered in lists of limited length.
    items = F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), values.alias("value"))
    lists = _let(items, lambda every: F.transform(F.sequence(F.lit(1), F.size(every), F.lit(TOGETHER)),
                                                  lambda first: F.slice(every, first, F.lit(TOGETHER))))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("done"))
    found = F.aggregate(lists, empty, place_some, lambda state: F.flatten(state["done"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def randomness(token: Column) -> Column:
    """Chance that a written word of this length looks as random as ``token``.

    The encoding is inferred from the letters and digits. Three tests compare
    them with words written in it: the chi-squared distance from a uniform use
    of the alphabet, the number of runs of words, of capitals and of digits,
    and the serial correlation of vowels. Their standard scores are added up;
    short tokens have small scores.
    """
    def measured(body: Column) -> Column:
        encoding = reduce(lambda others, e: F.when(body.rlike(e[0]), F.struct(F.lit(float(e[1])).alias("letters"), F.lit(e[2]).alias("turns"))).otherwise(others),
                          reversed(ENCODINGS[:-1]), F.struct(F.lit(float(ENCODINGS[-1][1])).alias("letters"), F.lit(ENCODINGS[-1][2]).alias("turns")))
        squares = F.aggregate(F.array_distinct(F.split(body, "")), F.lit(0.0),
                              lambda total, c: total + F.pow(F.length(body) - F.length(F.replace(body, c, F.lit(""))), F.lit(2)))
        # Capitalised words in a row are one run.
        runs = reduce(lambda text, kind: F.regexp_replace(text, *kind), (("[0-9]+", "0"), ("[A-Z]?[a-z]+", "a"), ("a+", "a"), ("[A-Z]+", "A")), body)
        sounds = F.regexp_replace(F.regexp_replace(body, "[aeiouyAEIOUY]+", "0"), "[A-Za-z1-9]+", "a")
        return F.struct(F.length(body).cast("double").alias("n"), encoding.alias("encoding"), squares.alias("squares"),
                        F.length(runs).alias("runs"), F.length(sounds).alias("sounds"))

    def scored(found: Column) -> Column:
        n, alphabet, turns = found["n"], found["encoding"]["letters"], found["encoding"]["turns"]
        expected = alphabet * (1 + (n - 1) * SAME_LETTER) - n
        uniform = (expected - (alphabet / n * found["squares"] - n)) / (2 * alphabet / n * F.sqrt(n * (n - 1) / 2 * SAME_LETTER))
        runs = (found["runs"] - 1 - (n - 1) * turns) / F.sqrt((n - 1) * turns * (1 - turns))
        serial = (n - found["sounds"] - (n - 1) * SAME_SOUND) / F.sqrt((n - 1) * SAME_SOUND * (1 - SAME_SOUND))
        score = F.least(F.greatest((uniform + runs + serial) / 3 ** 0.5, F.lit(-6.0)), F.lit(6.0))
        return F.when(n >= LEAST_TOKEN, _let(score, lambda s: 1 / (1 + F.exp(1.5976 * s + 0.07056 * s * s * s)))).otherwise(1.0)

    return _let(_let(F.regexp_replace(token, "[^A-Za-z0-9]", ""), measured), scored)


def _discoveries(tokens: Column) -> Column:
    """The tokens of a text that stay random when all are judged together.

    Benjamini-Hochberg over the chances, each divided by the token's length
    relative to the mean: long tokens, which carry more evidence, get more of
    the accepted false discoveries.
    """
    def kept(every: Column) -> Column:
        count, ranked = every["count"], every["ranked"]
        passing = F.filter(F.transform(ranked, lambda t, i: F.when(t["chance"] <= FALSE_DISCOVERIES * (i + 1) / count, i + 1)),
                           lambda i: i.isNotNull())
        return F.transform(F.slice(ranked, F.lit(1), F.coalesce(F.array_max(passing), F.lit(0))), lambda t: t["span"])

    def ranked(total: Column) -> Column:
        mean = total / F.size(tokens)
        judged = F.transform(tokens, lambda t: F.struct((randomness(t["token"]) * mean / F.length(t["token"])).alias("chance"), t.alias("span")))
        return F.struct(F.size(tokens).alias("count"), F.array_sort(judged).alias("ranked"))

    total = F.aggregate(tokens, F.lit(0.0), lambda total, t: total + F.length(t["token"]))
    return F.when(F.size(tokens) > 0, _let(_let(total, ranked), kept)).otherwise(tokens)


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole ``text`` in ``column``.

    An array, by start and kind, of ``start``, ``kind`` (a place in ``KINDS``),
    ``end`` (exclusive, in code points) and ``token``. ``assign`` is a value of at
    least 8 characters given to a password, token or key; ``access`` a cloud access
    key; ``hex`` at least 32 hexadecimal digits; ``random`` any other token that
    written words would hardly produce. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    fixed = F.concat(F.filter(_spans(text, ASSIGN, 0, value_group=1), lambda s: F.length(s["token"]) >= LEAST_VALUE),
                     _spans(text, ACCESS, 1), _spans(text, HEX, 2))

    def apart(token: Column) -> Column:
        return ~F.exists("base", lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))

    # The rows stay whole in a column of their own, so no name of theirs can clash.
    found = (docs.select(F.struct(*docs.columns).alias("row"), fixed.alias("base"), _spans(text, TOKEN, 3).alias("tokens"))
             .withColumn("tokens", F.filter("tokens", apart)))
    others = [F.col(f"row.`{name}`") for name in docs.columns if name != column]
    found = found.select("row", F.array_sort(F.concat("base", _discoveries(F.col("tokens")))).alias("found"))
    return found.select(*others, F.col("found").alias(column))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
