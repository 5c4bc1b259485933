"""Decoding of HTML character references by built-in expressions, by the rules of HTML 5."""

from __future__ import annotations

import json
from collections import defaultdict
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentlens.functions.columns import col

REFERENCE = r"^(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
REPLACEMENT, LAST_CODE_POINT = 0xFFFD, 0x10FFFF
# Numbers below this stand for other characters or none when they name controls.
FIRST_PLAIN_NUMBER = 0xA0
OPEN_NAMES = [name for name in html5 if not name.endswith(";")]


def _names_by_initial() -> Column:
    """Names by first character, then their text: two short lookups instead of a long one."""
    names: dict[str, dict[str, str]] = defaultdict(dict)
    for name, text in html5.items():
        names[name[0]][name] = text
    return F.from_json(F.lit(json.dumps(names)), "map<string,map<string,string>>")


def _named(ref: Column) -> Column:
    """Text of a named reference; without a semicolon the longest known name at its start counts."""
    names = _names_by_initial()

    def text_of(name: Column) -> Column:
        return F.try_element_at(F.try_element_at(names, F.substring(name, 1, 1)), name)

    lengths = range(max(map(len, OPEN_NAMES)), min(map(len, OPEN_NAMES)) - 1, -1)
    starts = [F.concat(text_of(F.substring(ref, 1, n)), F.substring(ref, n + 1, 40)) for n in lengths]
    return F.coalesce(text_of(ref), *starts, F.concat(F.lit("&"), ref))


def _numbered(ref: Column) -> Column:
    """Character of a decimal or hexadecimal reference; '' for code points that are no characters."""
    is_hex = F.lower(F.substring(ref, 2, 1)) == "x"
    digits = F.regexp_replace(ref, "^#[xX]?0*|;$", "")
    number = F.when(F.length(digits) > 8, F.lit(LAST_CODE_POINT + 1)).otherwise(
        F.coalesce(F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint"), F.lit(0)))
    low = F.array(*[F.lit(unescape(f"&#{n};")) for n in range(FIRST_PLAIN_NUMBER)])
    unusable = number.between(0xD800, 0xDFFF) | (number > LAST_CODE_POINT)
    no_character = number.between(0xFDD0, 0xFDEF) | (number.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
    code_point = F.when(unusable, F.lit(REPLACEMENT)).otherwise(number)
    return (F.when(number < FIRST_PLAIN_NUMBER, F.get(low, number.cast("int")))
            .when(~unusable & no_character, F.lit(""))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")))


def unescape_html(text: str | Column) -> Column:
    """``text`` with its named and numeric character references decoded; unknown ones stay."""
    t = col(text)
    pieces = F.split(t, "&")
    found = F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.struct(F.regexp_extract(p, REFERENCE, 1).alias("ref"), p.alias("piece")))
    decoded = F.transform(found, lambda f: F.concat(
        F.when(f["ref"] == "", F.lit("&")).when(f["ref"].startswith("#"), _numbered(f["ref"])).otherwise(_named(f["ref"])),
        F.substr(f["piece"], F.length(f["ref"]) + 1)))
    return F.when(F.contains(t, F.lit("&")), F.concat(pieces[0], F.array_join(decoded, ""))).otherwise(t)
